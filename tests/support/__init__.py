"""Test data and row-by-row reference models used to verify the jobs."""
