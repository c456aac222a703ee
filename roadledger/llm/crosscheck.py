"""Reference DuckDB queries for validating the output of the corpus jobs on small datasets."""

from pathlib import Path


def load_crosscheck_query(job: str) -> str:
    """Load the query in ``<job>.sql``, which reads from views named after the input tables."""
    return Path(__file__).with_name(f"{job}.sql").read_text()
