"""DuckDB reference queries for validating job output on small datasets.

Each query is stored next to its job as ``<job>.sql``. The queries favour clarity over scalability
and share no code with the Spark jobs. ``sources/stored_rows.sql`` defines the tables they read.
"""

from pathlib import Path

from roadledger.catalog import find_jobs

_PACKAGE = Path(__file__).parent
_STORED_ROWS_SQL_PATH = _PACKAGE / "sources" / "stored_rows.sql"


def load_crosscheck_queries() -> dict[str, str]:
    """Return complete queries keyed by job name. They read views named after the raw tables."""
    tables_sql = _STORED_ROWS_SQL_PATH.read_text()
    jobs = find_jobs()
    return {
        path.stem: f"{tables_sql}SELECT * FROM (\n{path.read_text()})"
        for path in sorted(_PACKAGE.rglob("*.sql"))
        if path.stem in jobs
    }
