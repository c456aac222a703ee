"""Data quality checks that find records violating the declared constraints."""
