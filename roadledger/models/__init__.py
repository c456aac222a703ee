"""Small models for planning: fitted by aggregation, saved as tables and applied by joins."""
