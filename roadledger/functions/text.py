"""SQL helpers for string literals, IN lists, identifier masks and CASE expressions."""

from collections.abc import Iterable

_WORD = r"[\p{L}\p{Nd}_]"

# Requires a leading word character, a later @ followed by a word character, and no line feeds.
EMAIL_PATTERN = rf"\A(?=[^\n]*+\z){_WORD}[^\n]*@{_WORD}"


def quote(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(column: str, values: Iterable[str], any_case: bool = False) -> str:
    """Build an IN predicate for ``column`` and ``values``. It is null if ``column`` is null."""
    if any_case:
        column, values = f"lower({column})", (value.lower() for value in values)
    return f"({column} IN ({', '.join(map(quote, values))}))"


def mask_to_regex(mask: str) -> str:
    """Convert an identifier mask to a regex, where A is an uppercase letter and 9 is a digit."""
    return "".join({"A": "[A-Z]", "9": "[0-9]"}[symbol] for symbol in mask)


def position_in(column: str, values: Iterable[str]) -> str:
    """Return the 1-based position of ``column`` in ``values``, or null if there is no match."""
    branches = (
        f"WHEN {quote(value)} THEN {position}"
        for position, value in enumerate(values, 1)
    )
    return f"CASE {column} {' '.join(branches)} END"


def first_matching_label(otherwise: str | None = None, **conditions: str) -> str:
    """Build a CASE expression that returns the first true condition's name, or ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {quote(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {quote(otherwise) if otherwise else 'NULL'} END"


def any_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with OR. The predicate is false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true if all ``columns`` are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"
