"""General-purpose DataFrame operators that remain exact and parallel under heavy key skew."""
