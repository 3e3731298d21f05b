import os
from collections import Counter

from pyspark.sql import functions as F

CATALOG_SCHEMA = "path string, name string, type string, ext_norm string, top_folder string, tags string, well string"


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and ``odd``)."""
    return os.environ["TEST_DATA_DIR"]


def catalog_rows(spark, rows):
    """A raw catalog DataFrame from tuples (path, name, type, ext_norm, top_folder, tags, well)."""
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def as_dicts(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def multiset(rows, cols):
    return Counter(tuple(_freeze(r[c]) for c in cols) for r in rows)


def _freeze(v):
    if isinstance(v, list):
        return tuple(_freeze(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _freeze(x)) for k, x in v.items()))
    return v


def raw_catalog(spark, data_dir):
    """The catalog table with nulls as "" (what every job sees)."""
    from welldex.plans import tables
    return tables.catalog(spark, data_dir)


def no_python_eval(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "PythonEval" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


__all__ = ["F", "data_root", "catalog_rows", "as_dicts", "multiset", "raw_catalog", "no_python_eval", "plan_text"]
