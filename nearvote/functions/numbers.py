"""Column expressions for finiteness checks, safe arithmetic and number parsing."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from nearvote.functions.columns import quoted

# A decimal number with optional sign and exponent. Possessive quantifiers keep matching linear.
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def all_finite(columns: Sequence[str]) -> Column:
    """Check that none of `columns` is null, NaN or infinite. The result is never null."""
    conditions = [
        f"{name} IS NOT NULL AND abs({name}) < double('inf')"
        for name in map(quoted, columns)
    ]
    return F.expr(" AND ".join(conditions))


def finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < math.inf, value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def mean_score(column: str) -> Column:
    """Average scores in [0, 1], propagating NaN. Decimal sums are exact, so the result is independent of row order."""
    mean = F.sum(F.col(column).try_cast("decimal(28, 26)")).cast("double") / F.count(
        column
    )
    return F.when(F.isnan(F.max(column)), math.nan).otherwise(mean)


def euclidean(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Compute the Euclidean distance between two lists of columns, summing the squares in column order."""
    differences = [a - b for a, b in zip(left, right, strict=True)]
    return F.sqrt(reduce(add, [difference * difference for difference in differences]))


def parse_decimal(text: Column) -> Column:
    """Parse `text` as a finite decimal number, ignoring surrounding whitespace. Return null for invalid input."""
    return finite_or_null(
        F.when(text.rlike(rf"\A\s*+{DECIMAL_PATTERN}\s*+\z"), text.try_cast("double"))
    )


def parse_money(text: Column) -> Column:
    """Parse amounts such as `" 17,50,000 "` like `parse_decimal`, ignoring commas and outer quotes. A lone dash is 0."""
    amount = F.regexp_extract(
        F.replace(text, F.lit(",")),
        rf'\A\s*+"*+\s*+({DECIMAL_PATTERN}|-)\s*+"*+\s*+\z',
        1,
    )
    return finite_or_null(F.regexp_replace(amount, r"\A-\z", "0").try_cast("double"))
