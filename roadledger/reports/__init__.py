"""Reports and audits over stored rows (the first record per key, whether valid or not)."""
