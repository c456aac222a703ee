"""Jobs that orchestrate constraints and business rules to validate, load and delete records."""
