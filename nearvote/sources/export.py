"""Parsing of headerless CSV exports, stored as a directory of text files or as a Parquet table of raw lines."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.functions import delimited
from nearvote.functions.columns import evaluate_once
from nearvote.functions.numbers import parse_decimal, parse_money
from nearvote.roles import Roles
from nearvote.sources.lines import (
    POSITION_COLUMNS,
    RECORD_ID,
    is_parquet_path,
    read_lines,
    list_text_files,
)
from nearvote.sources.tables import Output
from nearvote.workspace import materialize, run_concurrently


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


@dataclass(frozen=True)
class Layout:
    """Maps a record's numeric (`numbers`) and string (`texts`) columns to zero-based field positions.

    `label` names one of the string columns, and `money` lists the numeric columns formatted as currency amounts.
    """

    numbers: Mapping[str, int]
    texts: Mapping[str, int]
    label: str
    money: tuple[str, ...] = ()

    @property
    def roles(self) -> Roles:
        return Roles(RECORD_ID, tuple(self.numbers), self.label)

    @property
    def columns(self) -> list[str]:
        return [
            *(name for name in self.texts if name != self.label),
            *self.numbers,
            self.label,
        ]

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add the parsed record columns, plus `reason` and `bad_field` for malformed lines.

        `line` is set to null for valid records, so downstream stages do not carry the raw text.
        """
        positions = {**self.texts, **self.numbers}
        fields_df = lines_df.withColumn(
            "_fields",
            evaluate_once(
                delimited.extract_fields(F.col("line"), list(positions.values()))
            ),
        )
        raw_columns = {
            name: F.get("_fields", index) for index, name in enumerate(positions)
        }
        numeric_columns = {
            name: (parse_money if name in self.money else parse_decimal)(
                raw_columns[name]
            )
            for name in self.numbers
        }
        has_enough_fields = raw_columns[max(positions, key=positions.get)].isNotNull()
        invalid_positions = [
            F.when(F.col(name).isNull(), positions[name])
            for name in sorted(self.numbers, key=positions.get)
        ]
        reason = (
            F.when(F.col("_fields").isNull(), "open_quote")
            .when(~has_enough_fields, "too_few_fields")
            .when(F.col("bad_field").isNotNull(), "bad_number")
        )
        return (
            fields_df.withColumns(raw_columns | numeric_columns)
            .withColumn(
                "bad_field", F.when(has_enough_fields, F.coalesce(*invalid_positions))
            )
            .withColumn("reason", reason)
            .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
            .drop("_fields")
        )


# Positions of the fields read from each line of the investments export.
INVESTMENTS_LAYOUT = Layout(
    numbers={
        "total_funding": 5,
        "rounds": 11,
        "seed_funding": 18,
        "venture": 19,
        "round_a": 32,
        "round_b": 33,
    },
    texts={"name": 1, "status": 6},
    label="status",
    money=("total_funding",),
)


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Return each line's ID and position with its `fields` and `n_fields`; both are null if a quote is unclosed."""
    records_df = read_lines(spark, path).withColumn(
        "fields", delimited.fields(F.col("line"))
    )
    return records_df.select(
        RECORD_ID, *POSITION_COLUMNS, F.array_size("fields").alias("n_fields"), "fields"
    )


@dataclass(frozen=True)
class Export:
    """The parsed and numbered lines of an export. Each line appears in either `records` or `malformed`."""

    path: str
    layout: Layout
    lines: DataFrame

    @classmethod
    def scan(
        cls, spark: SparkSession, path: str, layout: Layout = INVESTMENTS_LAYOUT
    ) -> Export:
        """Parse an export for a single use. Parquet input is not materialized, and only used columns are shuffled."""
        return cls(path, layout, read_lines(spark, path, layout.parse))

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        layout: Layout = INVESTMENTS_LAYOUT,
        record_filter: Column | bool = True,
    ) -> Export:
        """Parse an export once for reuse, materializing malformed lines and records that match `record_filter`."""
        export = cls.scan(spark, path, layout)
        lines_df = export.lines.filter(
            F.col("reason").isNotNull() | F.lit(record_filter)
        )
        # Text input was already materialized in order to number its lines.
        return replace(
            export, lines=materialize(lines_df) if is_parquet_path(path) else lines_df
        )

    def records(self) -> DataFrame:
        return self.lines.filter("reason IS NULL").select(
            RECORD_ID, *self.layout.columns
        )

    def malformed(self) -> DataFrame:
        """Return the lines that failed to parse, with their `line_number` within the file and the `reason`."""
        return self.lines.filter("reason IS NOT NULL").select(
            *POSITION_COLUMNS, "line_number", "reason", "bad_field", "line"
        )

    def line_counts(self) -> DataFrame:
        """Return `n_lines`, `n_loaded`, `n_quarantined` and `first_record_id` per file, including empty text files."""
        lines_df = self.lines.select("file_name", RECORD_ID, "reason")
        if not is_parquet_path(self.path):
            lines_df = lines_df.unionByName(
                list_text_files(lines_df.sparkSession, self.path),
                allowMissingColumns=True,
            )
        return lines_df.groupBy("file_name").agg(
            F.count(RECORD_ID).alias("n_lines"),
            F.count_if(F.col(RECORD_ID).isNotNull() & F.col("reason").isNull()).alias(
                "n_loaded"
            ),
            F.count("reason").alias("n_quarantined"),
            F.min(RECORD_ID).alias("first_record_id"),
        )

    def store(self, output: Output) -> DataFrame:
        """Overwrite the `features`, `labels` and `quarantine` tables, and return the valid records."""
        records_df = self.records()
        label_col = self.layout.label
        run_concurrently(
            output.spark,
            lambda: output["features"].replace(records_df.drop(label_col)),
            lambda: output["labels"].replace(records_df.select(RECORD_ID, label_col)),
            lambda: output["quarantine"].replace(self.malformed()),
        )
        return records_df


def raise_if_malformed(malformed_df: DataFrame) -> None:
    """Raise `MalformedLineError` for the first line in `malformed_df`, if any."""
    first_row = malformed_df.orderBy(*POSITION_COLUMNS).first()
    if first_row:
        detail = (
            "" if first_row.bad_field is None else f" in field {first_row.bad_field}"
        )
        raise MalformedLineError(
            f"{first_row.file_name}, line {first_row.line_number}: {first_row.reason}{detail}"
        )
