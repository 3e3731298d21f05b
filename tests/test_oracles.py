"""Queries against their oracle SQL, run by DuckDB over the same Parquet tables."""

import os
from collections import Counter

import duckdb
import pytest

from helpers import data_root
from welldex.plans import catalog_jobs, dossier_jobs, report_jobs
from welldex.plans.oracles import ORACLE_SQL

QUERIES = {
    "read_catalog": catalog_jobs.read_catalog,
    "read_whitelist": catalog_jobs.read_whitelist,
    "exclude_folders": catalog_jobs.exclude_folders,
    "score_paths": dossier_jobs.score_paths,
    "assign_event_dates": report_jobs.assign_event_dates,
}
TABLES = ("catalog", "well_list", "report_files", "section_docs")


def _duckdb_rows(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return Counter(tuple(r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_oracle_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    got = QUERIES[name](spark, data_dir)
    want = _duckdb_rows(data_dir, ORACLE_SQL[name])
    rows = Counter(tuple(r) for r in got.collect())
    assert sum(rows.values()) == sum(want.values())
    assert rows == want


def test_every_oracle_sql_is_tested():
    assert set(ORACLE_SQL) == set(QUERIES)
