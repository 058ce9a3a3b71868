"""Literal helpers for expressions generated as SQL text, with one term per field or matrix column."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEEDS_ESCAPE = re.compile(r"[^A-Za-z0-9 _.,()+-]")


def quoted(text: str) -> str:
    """Return an escaped SQL string literal. Safe for any text, including values read from the data."""
    return (
        "'"
        + _NEEDS_ESCAPE.sub(lambda match: f"\\U{ord(match.group()):08X}", text)
        + "'"
    )


def to_literal_list(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(quoted, values))


def double(value: float) -> str:
    """Format ``value`` as a SQL double literal without loss of precision."""
    return f"({float(value)!r}D)"


def double_array(values: Iterable[float]) -> str:
    """Format values as a SQL array of double literals."""
    return f"array({', '.join(map(double, values))})"


def matching_condition_names(conditions: dict[str, str]) -> Column:
    """Return the names whose SQL condition is true, in code point order, or an empty array if none match."""
    name_exprs = ", ".join(
        f"IF({conditions[name]}, {quoted(name)}, NULL)" for name in sorted(conditions)
    )
    return F.expr(f"array_remove(split(concat_ws(';', {name_exprs}), ';'), '')")


def no_condition_matches(conditions: Iterable[str]) -> Column:
    """Return true if none of the SQL conditions is true. The result is never null.

    This is deliberately a conjunction. Catalyst duplicates a single filter predicate for every combination
    of its columns that are aliased downstream, which runs out of memory when it covers a whole record.
    """
    return F.expr(
        " AND ".join(f"({condition}) IS NOT TRUE" for condition in conditions)
    )
