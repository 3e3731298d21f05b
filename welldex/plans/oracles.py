"""Oracle SQL (DuckDB dialect) for queries whose result SQL states directly.

Each statement reads the tables as views named after them and returns the same
columns as the query.  The statements live beside their queries; this module
only gathers them by query name.  Tests run both and compare.
"""

from .catalog_jobs import EXCLUDE_FOLDERS_SQL, READ_CATALOG_SQL, READ_WHITELIST_SQL
from .dossier_jobs import SCORE_PATHS_SQL
from .report_jobs import ASSIGN_EVENT_DATES_SQL

ORACLE_SQL: dict[str, str] = {
    "read_catalog": READ_CATALOG_SQL,
    "read_whitelist": READ_WHITELIST_SQL,
    "exclude_folders": EXCLUDE_FOLDERS_SQL,
    "score_paths": SCORE_PATHS_SQL,
    "assign_event_dates": ASSIGN_EVENT_DATES_SQL,
}
