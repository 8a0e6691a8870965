"""Array expressions that run in near-linear time on very long texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nearvote.functions.columns import let

# A fixed-width encoding allows constant-time slicing, whereas slicing a string scans it from the start.
FIXED_WIDTH, CHARACTER_BYTES = "UTF-32", 4


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count` - 1. Unlike `sequence`, the result is empty, not descending, if `count` < 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums by adding the array to itself at doubling offsets (Hillis-Steele scan)."""

    def add_shifted(sums: Column, level: Column) -> Column:
        zeros = F.array_repeat(F.lit(0), F.pow(F.lit(2), level).cast("int"))
        return F.zip_with(
            sums,
            F.slice(F.concat(zeros, sums), 1, F.size(sums)),
            lambda value, shifted: value + shifted,
        )

    def scan_levels(values: Column) -> Column:
        return index_range(F.ceil(F.log2(F.size(values) + 1)))

    return let(
        numbers.cast("array<int>"),
        lambda values: F.aggregate(scan_levels(values), values, add_shifted),
    )


def encode_code_points(text: Column) -> Column:
    """Encode `text` as fixed-width bytes for `slice_code_points`."""
    return F.encode(text, FIXED_WIDTH)


def slice_code_points(encoded: Column, start: Column, length: Column | int) -> Column:
    """Return the bytes of `length` code points, starting at the zero-based index `start`."""
    return F.substring(
        encoded, start * CHARACTER_BYTES + 1, F.lit(length * CHARACTER_BYTES)
    )
