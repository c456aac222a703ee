"""Spark SQL expression builders. They take and return SQL strings and use only built-in functions."""
