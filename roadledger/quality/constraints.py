"""Row-level constraints, expressed as SQL predicates that are true on a violation.

Nulls pass every constraint except ``required``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from roadledger.functions.text import any_of, is_in
from roadledger.sources.schema import TABLES, Field


@dataclass(frozen=True)
class ConstraintCheck:
    """A column check with a violation predicate (``test``) and a value to report (``evidence``)."""

    rule: str
    column: str
    test: str
    evidence: str


def build_field_checks(
    field: Field, value: str | None = None, scope: str = "true"
) -> Iterator[ConstraintCheck]:
    """Yield the constraint checks of ``field`` for ``value``, which defaults to the column itself.

    Size limits apply to every row; the other constraints apply only to rows matching ``scope``.
    """
    value = value or field.name
    if field.required:
        yield ConstraintCheck(
            "required", field.name, f"{scope} AND {value} IS NULL", "NULL"
        )
    if field.width or field.digits:
        digits = f"replace(CAST({value} AS STRING), '-')"
        size = f"length({value if field.width else digits})"
        max_value = 10 ** (field.digits or 0) - 1
        out_of_range = f"{value} NOT BETWEEN -{max_value} AND {max_value}"
        too_large = f"{size} > {field.width}" if field.width else out_of_range
        yield ConstraintCheck("widths", field.name, too_large, size)
    if field.pattern:
        malformed = f"{value} NOT RLIKE r'{field.pattern}'"
        yield ConstraintCheck("formats", field.name, f"{scope} AND {malformed}", value)
    if field.values:
        is_allowed = is_in(value, field.values, any_case=True)
        yield ConstraintCheck(
            "domains", field.name, f"{scope} AND NOT {is_allowed}", value
        )


def build_file_checks(table: str) -> Iterator[ConstraintCheck]:
    """Yield the column checks for a table's source files, including nested struct fields."""
    for field in TABLES[table].fields:
        yield from build_field_checks(field, scope=field.applies)
    for struct, nested_table in TABLES[table].nested.items():
        for field in TABLES[nested_table].fields:
            yield from build_field_checks(
                field, f"{struct}.{field.name}", f"{struct} IS NOT NULL"
            )


def violates_field(field: Field, value: str | None = None) -> str:
    """Return a null-safe predicate that is true if ``value`` violates a constraint of ``field``."""
    return (
        f"({any_of(check.test for check in build_field_checks(field, value))} IS TRUE)"
    )


def is_invalid(table: str) -> str:
    """Return a null-safe predicate that is true if a row violates an applicable constraint.

    Nested structs are treated as separate tables and are not checked here.
    """
    predicates = (
        f"{field.applies} AND {violates_field(field)}" for field in TABLES[table].fields
    )
    return f"({any_of([*predicates, *TABLES[table].checks.values()])} IS TRUE)"


def unique_keys(table: str) -> list[list[str]]:
    """Return a key expression per unique column, which is null where the column does not apply."""
    unique_fields = (field for field in TABLES[table].fields if field.unique)
    return [[f"IF({field.applies}, {field.name}, NULL)"] for field in unique_fields]
