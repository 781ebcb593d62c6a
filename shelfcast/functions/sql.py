"""Conversions between Python values, SQL expression strings and columns."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dollar sign is escaped because Spark would substitute ${...} even inside quotes.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to columns, for methods with no ``Expr`` variant, such as ``agg``."""
    return [F.expr(expression) for expression in expressions]


def literal(value: object) -> str:
    """Format a string, number, date or datetime as a SQL literal, or a sequence of them as an array."""
    match value:
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
        case int():
            return str(value)
        case float():
            return f"double('{value}')"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def is_in(value: str, choices: tuple | list) -> str:
    """Check whether ``value`` is in ``choices``. Always false if ``choices`` is empty."""
    return f"({value} IN ({', '.join(map(literal, choices))}))" if choices else "false"


def evaluate_once(value: str) -> str:
    """Wrap ``value`` so that a projection evaluates it only once per row.

    Catalyst inlines a projected expression into every filter that uses it. It can't push those filters through
    a generator, so a single-element ``explode`` prevents an expensive expression from being recomputed.
    """
    return f"explode(array({value}))"
