"""Metric curve CSV files for plotting: a `neighbors` column plus one column per class, with one row per k."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.functions import delimited
from nearvote.functions.numbers import parse_decimal
from nearvote.operators.metrics import unpivot_scores
from nearvote.operators.voting import NEIGHBORS
from nearvote.sources import files
from nearvote.workspace import materialize, create_small_df

# Matches one CSV record, which may span several lines because a quoted class name can contain a newline.
CSV_LINE_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def write_curves(
    sweep_df: DataFrame, label_col: str, metrics: Sequence[str], output_dir: str
) -> None:
    """Write `<metric>.txt` for each metric, from a DataFrame with one row per neighbour count and class.

    Lines are built in Spark and streamed through the driver. Class names round-trip through `read_curves` unchanged.
    """
    spark = sweep_df.sparkSession
    classes = sweep_df.agg(F.sort_array(F.collect_set(label_col))).scalar()
    headers_df = create_small_df(
        spark, [(metric,) for metric in metrics], "metric string"
    )
    scores = F.map_from_entries(F.collect_list(F.struct(label_col, "value"))).alias(
        "scores"
    )
    scores_df = (
        unpivot_scores(sweep_df, [NEIGHBORS, label_col], metrics)
        .groupBy("metric", NEIGHBORS)
        .agg(scores)
    )
    scores_df = scores_df.unionByName(headers_df, allowMissingColumns=True).withColumn(
        "classes", classes
    )

    scores_by_class = F.map_zip_with(
        F.map_from_arrays("classes", "classes"), "scores", lambda name, _, score: score
    )
    header = F.array_prepend(
        F.transform(F.col("classes").cast("array<string>"), _quote_csv_field), NEIGHBORS
    )
    values = F.array_prepend(
        F.map_values(scores_by_class).cast("array<string>"),
        F.col(NEIGHBORS).cast("string"),
    )
    lines_df = scores_df.select(
        "metric",
        NEIGHBORS,
        F.array_join(F.coalesce(values, header), ",", "").alias("line"),
    )
    sorted_df = lines_df.repartition("metric").sortWithinPartitions("metric", NEIGHBORS)
    for metric, metric_rows in groupby(
        sorted_df.toLocalIterator(), lambda row: row.metric
    ):
        files.write_lines(
            spark, f"{output_dir}/{metric}.txt", (row.line for row in metric_rows)
        )


def _quote_csv_field(name: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(name.rlike(r'[",\r\n]'), quoted).otherwise(name)


def read_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files written by `write_curves` as `file_name`, `neighbors`, `class_name` and `value`."""
    parsed_lines = F.transform(
        F.regexp_extract_all("content", F.lit(CSV_LINE_PATTERN), 1), delimited.fields
    )
    files_df = read_curve_folder(spark, input_dir).select(
        "file_name", parsed_lines.alias("lines")
    )
    rows_df = files_df.selectExpr(
        "file_name",
        "get(lines, 0) AS header",
        "explode(slice(lines, 2, size(lines))) AS cells",
    )
    cells_df = rows_df.select(
        "*", F.posexplode("header").alias("place", "class_name")
    ).filter("place > 0")
    select_exprs = [
        f"int(cells[0]) AS {NEIGHBORS}",
        "class_name",
        "try_cast(get(cells, place) AS double) AS value",
    ]
    return cells_df.selectExpr("file_name", *select_exprs).filter("value IS NOT NULL")


def read_curve_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the `.txt` files under `input_dir` as `experiment_id`, `file_name`, `path` and `content`.

    `experiment_id` is the name of the file's parent directory, if numeric. Spark does not list zero-byte files.
    """
    path = files.percent_decode(F.col("_metadata.file_path"))
    return spark.read.text(
        input_dir, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.txt"
    ).select(
        F.regexp_extract(path, r"/(\d+)/[^/]+\z", 1)
        .try_cast("long")
        .alias("experiment_id"),
        F.substring_index(path, "/", -1).alias("file_name"),
        path.alias("path"),
        F.col("value").alias("content"),
    )


@dataclass(frozen=True)
class CurveFiles:
    """Parsed lines of curve files from other tools, which use padded, unquoted cells. Skipped lines have a `reason`."""

    lines: DataFrame
    file: list[str]

    @classmethod
    def parse(cls, contents_df: DataFrame) -> CurveFiles:
        """Parse `contents_df`, which has one row per file: its `content` plus key columns that identify the file."""
        key_columns = [name for name in contents_df.columns if name != "content"]
        numbered_lines = F.transform(
            F.split("content", "\n"),
            lambda text, index: F.struct(
                (index + 1).alias("line_number"), text.alias("line")
            ),
        )
        non_blank_lines = F.filter(
            numbered_lines, lambda x: delimited.strip(x["line"]) != ""
        )
        non_blank_df = contents_df.select(*key_columns, non_blank_lines.alias("lines"))
        with_header_df = non_blank_df.withColumn(
            "header", delimited.split_unquoted_line(F.get("lines.line", 0))
        )
        # An unparseable file keeps one row with a null line so that it can be reported.
        data_lines = F.when(
            F.array_contains("header", NEIGHBORS), F.slice("lines", 2, F.size("lines"))
        )
        lines_df = with_header_df.select(
            *key_columns, "header", F.inline_outer(data_lines)
        )
        lines_df = lines_df.withColumn(
            "cells", delimited.split_unquoted_line(F.col("line"))
        )

        matches_header_size = F.size("cells") == F.size("header")
        raw_k = F.get("cells", F.array_position("header", NEIGHBORS).cast("int") - 1)
        lines_df = lines_df.withColumn(
            NEIGHBORS,
            F.when(
                matches_header_size & raw_k.rlike(r"\A[0-9]{1,9}\z"),
                raw_k.try_cast("int"),
            ),
        )
        dedup_window = Window.partitionBy(*key_columns, NEIGHBORS).orderBy(
            "line_number"
        )
        reason = (
            F.when(F.col("header").isNull(), "empty_file")
            .when(~F.array_contains("header", NEIGHBORS), "no_header")
            .when(F.col("line").isNull(), "no_lines")
            .when(~matches_header_size, "ragged_line")
            .when(F.col(NEIGHBORS).isNull(), "bad_neighbors")
            .when(F.lead("line_number").over(dedup_window).isNotNull(), "superseded")
        )
        return cls(materialize(lines_df.withColumn("reason", reason)), key_columns)

    def series(self) -> DataFrame:
        """Return one row per file, `neighbors` and `class_name`; `value` is null unless the cell is a finite number."""
        cells_df = self.lines.filter("reason IS NULL").select(
            "*", F.posexplode("header").alias("place", "class_name")
        )
        is_first_occurrence = (
            F.array_position("header", F.col("class_name")) == F.col("place") + 1
        )
        value = parse_decimal(F.get("cells", F.col("place"))).alias("value")
        class_cells_df = cells_df.filter(
            is_first_occurrence & (F.col("class_name") != NEIGHBORS)
        )
        return class_cells_df.select(*self.file, NEIGHBORS, "class_name", value)

    def skipped(self) -> DataFrame:
        """Return the skipped files and lines with their `reason`. `line_number` is null for a skipped file."""
        return self.lines.filter("reason IS NOT NULL").select(
            *self.file, "line_number", "reason", "line"
        )
