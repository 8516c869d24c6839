"""Helpers for embedding literal values in Spark SQL."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark substitutes ${name} variables even inside string literals, so the dollar sign is escaped too.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def sql_literal(value: int | str) -> str:
    """Format an integer or string as an escaped SQL literal."""
    return str(value) if isinstance(value, int) else f"'{value.translate(_ESCAPES)}'"


def is_one_of(expression: str, values: Iterable[int | str]) -> Column:
    """Build an IN predicate like ``Column.isin``, using a single JVM call instead of several per value."""
    in_list = ", ".join(map(sql_literal, values))
    return F.expr(f"{expression} IN ({in_list})" if in_list else "false")
