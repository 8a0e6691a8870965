"""Column expressions for parsing comma-separated lines.

Spark's CSV reader needs the field count in advance and silently repairs stray quotes. These
expressions preserve every field as written, so that malformed lines can be reported accurately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from nearvote.functions.columns import let

# Placeholders for a quote and a quoted comma. Every quote is replaced, so neither can collide with the input.
QUOTE, QUOTED_COMMA = '"q', '"c'


def _split_masked_fields(line: Column) -> Column:
    """Split `line` into masked fields to be decoded with `_unquote_field`. Return null if a quote is unclosed.

    Masking quoted commas allows a plain split, which is several times faster than a regex.
    """

    def mask_quoted_commas(segment, index):
        return F.when(
            index % 2 == 1, F.replace(segment, F.lit(","), F.lit(QUOTED_COMMA))
        ).otherwise(segment)

    segments = F.split(line, '"')
    return F.when(
        F.size(segments) % 2 == 1,
        F.split(F.array_join(F.transform(segments, mask_quoted_commas), QUOTE), ","),
    )


def _unquote_field(field: Column) -> Column:
    """Unmask a field from `_split_masked_fields`, removing enclosing quotes and unescaping doubled quotes inside them."""

    def unquote(raw_field: Column) -> Column:
        inner = F.replace(
            F.substring(raw_field, 2, F.length(raw_field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(raw_field.like('"%"'), inner).otherwise(raw_field)

    unmasked = F.replace(
        F.replace(field, F.lit(QUOTED_COMMA), F.lit(",")), F.lit(QUOTE), F.lit('"')
    )
    return F.when(field.contains('"'), let(unmasked, unquote)).otherwise(field)


def fields(line: Column) -> Column:
    """Parse `line` into an array of field values. Return null if a quote is unclosed."""
    return F.transform(_split_masked_fields(line), _unquote_field)


def extract_fields(line: Column, indices: Sequence[int]) -> Column:
    """Extract the fields at the zero-based `indices`, with null for missing ones. Return null if a quote is unclosed."""

    def select_fields(masked_fields: Column) -> Column:
        return F.when(
            masked_fields.isNotNull(),
            F.array(*[F.get(masked_fields, index) for index in indices]),
        )

    return F.transform(let(_split_masked_fields(line), select_fields), _unquote_field)


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's `trim` would leave tabs and carriage returns."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def split_unquoted_line(line: Column) -> Column:
    """Split an unquoted line on commas and strip each field."""
    return F.transform(F.split(line, ","), strip)
