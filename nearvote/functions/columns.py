"""Small helpers for naming and building columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def unique(names: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(names))


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so that the optimizer does not inline it into each filter or join that uses it."""
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.get(F.transform(F.array(value), body), 0)


def explode_literals(values: Iterable) -> Column:
    """Explode a small collection of literals into one row per value."""
    return F.explode(F.lit(list(values)))


def utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    micros = f"unix_micros({quoted(timestamp_column)})"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"
    )
