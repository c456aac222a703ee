"""Table schemas and their file readers and writers."""
