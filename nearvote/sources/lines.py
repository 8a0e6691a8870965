"""Read export lines with their positions and line numbers, from text files or a Parquet table of lines."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.functions.columns import evaluate_once
from nearvote.operators.joins import LookupTable
from nearvote.operators.ordering import with_running_totals
from nearvote.sources import files
from nearvote.sources.catalog import SCHEMAS
from nearvote.workspace import materialize, create_small_df, ensure_parallelism

RECORD_ID = "record_id"
POSITION_COLUMNS = ["file_name", "byte_offset"]
# Number of positions sampled per range partition when choosing partition boundaries.
SAMPLES_PER_PARTITION = 20

LineTransform = Callable[[DataFrame], DataFrame]


def is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, path: str, transform: LineTransform = lambda df: df
) -> DataFrame:
    """Read lines with their `POSITION_COLUMNS`, `RECORD_ID` (0-based, in position order) and per-file `line_number`.

    `transform` maps each line to one row before numbering, so the data it drops is never materialized or shuffled.
    """
    if is_parquet_path(path):
        return _number_table_lines(
            spark.read.schema(SCHEMAS["investment_lines"]).parquet(path), transform
        )
    return number_text_lines(
        extract_text_lines(spark.read.text(path, recursiveFileLookup=True), path),
        transform,
    )


def list_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name` of every file that `read_lines` reads, including empty files."""
    uri_rows = [
        (uri,) for uri in spark.read.text(path, recursiveFileLookup=True).inputFiles()
    ]
    return create_small_df(spark, uri_rows, "uri string").select(
        files.relative_path(spark, "uri", path).alias("file_name")
    )


def extract_text_lines(scan_df: DataFrame, path: str) -> DataFrame:
    """Select the columns `number_text_lines` needs from a batch or streaming scan of the text files under `path`.

    File names are relative to `path`. Lines may end in LF, CRLF or CR, and files may be compressed.
    As usual in Spark, files and directories whose names start with `_` or `.` are skipped.
    """
    return scan_df.select(
        files.relative_path(scan_df.sparkSession, "_metadata.file_path", path).alias(
            "file_name"
        ),
        F.col("_metadata.file_size").alias("_file_bytes"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.octet_length("value").alias("_bytes"),
        F.col("value").alias("line"),
    )


def number_text_lines(scan_df: DataFrame, transform: LineTransform) -> DataFrame:
    """Add the byte offset, record ID and line number to each line of a text scan.

    Spark reads a large file in blocks, each in order, so a block's start is derived from the preceding block sizes.
    Numbering does not shuffle the lines. Byte offsets do, but Spark computes them only if they are used. Spark does
    not expose line terminators, so each counts as one byte unless the file size shows that all are two bytes (CRLF).
    """
    lines_df = materialize(
        transform(scan_df.withColumn("_row", F.monotonically_increasing_id()))
    )
    block_keys = ["file_name", "_block"]
    agg_exprs = [
        "count(*) AS n",
        "sum(_bytes) AS size",
        "min(_row) AS row",
        "max(_file_bytes) AS file_bytes",
    ]
    block_stats_df = materialize(
        lines_df.groupBy(*block_keys).agg(*map(F.expr, agg_exprs))
    )
    file_window = Window.partitionBy("file_name")
    n_lines = F.sum("n").over(file_window)
    newline_bytes = F.col("file_bytes") - F.sum("size").over(file_window)
    is_crlf = (newline_bytes > n_lines) & newline_bytes.between(
        2 * n_lines - 2, 2 * n_lines
    )
    block_offsets_df = with_running_totals(
        block_stats_df, [], block_keys, through="n"
    ).select(
        *block_keys,
        F.expr("through - n - row AS _id_shift"),
        (F.sum("n").over(file_window.orderBy("_block")) - F.expr("n + row - 1")).alias(
            "_line_shift"
        ),
        (F.sum("size").over(file_window.orderBy("_block")) - F.col("size")).alias(
            "_block_bytes"
        ),
        is_crlf.alias("_has_long_ends"),
    )
    prior_text_bytes = F.expr("_block_bytes - _bytes") + F.sum("_bytes").over(
        Window.partitionBy(*block_keys).orderBy("_row")
    )
    prior_newline_bytes = F.expr("(_row + _line_shift - 1) * if(_has_long_ends, 2, 1)")
    return (
        LookupTable.of(block_offsets_df)
        .join(lines_df, block_keys)
        .select(
            *[name for name in lines_df.columns if not name.startswith("_")],
            (prior_text_bytes + prior_newline_bytes).alias("byte_offset"),
            F.expr("_row + _id_shift").alias(RECORD_ID),
            F.expr("_row + _line_shift AS line_number"),
        )
    )


def _number_table_lines(lines_df: DataFrame, transform: LineTransform) -> DataFrame:
    """Add the record ID and line number to a table of lines by range partitioning on position.

    Boundaries and counts use only the position columns, so the lines are shuffled once and never materialized.
    """
    positions_df = lines_df.select(*POSITION_COLUMNS)
    sample_size = SAMPLES_PER_PARTITION * int(
        lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = positions_df.filter(
        F.xxhash64(*POSITION_COLUMNS) % (positions_df.count() // sample_size + 1) == 0
    )
    boundaries = [
        row.asDict()
        for row in sorted(sample_df.collect())[
            SAMPLES_PER_PARTITION::SAMPLES_PER_PARTITION
        ]
    ]
    boundary_array = _array_literal(
        boundaries, f"array<{positions_df.schema.simpleString()}>"
    )

    def with_partition_id(df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before the row's position, using binary search."""
        df = df.withColumn("_slice", evaluate_once(F.lit(0)))
        for bit in reversed(range(len(boundaries).bit_length())):
            candidate_id = F.col("_slice") + (1 << bit)
            reaches_boundary = F.struct(*POSITION_COLUMNS) >= F.get(
                boundary_array, candidate_id - 1
            )
            df = df.withColumn(
                "_slice",
                F.when(reaches_boundary, candidate_id).otherwise(F.col("_slice")),
            )
        return df

    in_next_boundary_file = (
        F.col("file_name") == F.get(boundary_array, F.col("_slice"))["file_name"]
    )
    counts = sorted(
        with_partition_id(positions_df)
        .groupBy("_slice")
        .agg(F.count("*"), F.count_if(in_next_boundary_file))
        .collect()
    )
    id_offsets = list(accumulate((size for _, size, _ in counts), initial=0))
    # For each partition, the number of lines of its first file that fall in earlier partitions.
    line_offsets = [0]
    for partition_id, _, n_carried_lines in counts[: len(boundaries)]:
        is_same_file = (
            partition_id
            and boundaries[partition_id - 1]["file_name"]
            == boundaries[partition_id]["file_name"]
        )
        line_offsets.append(n_carried_lines + (line_offsets[-1] if is_same_file else 0))

    id_offset, line_offset = (
        _array_literal(values, "array<bigint>")[F.col("_slice")]
        for values in (id_offsets, line_offsets)
    )
    in_first_file = (
        F.col("file_name") == F.get(boundary_array, F.col("_slice") - 1)["file_name"]
    )
    row_in_partition = F.row_number().over(
        Window.partitionBy("_slice").orderBy(*POSITION_COLUMNS)
    )
    row_in_file = F.row_number().over(
        Window.partitionBy("_slice", "file_name").orderBy("byte_offset")
    )
    numbering = {
        RECORD_ID: id_offset + row_in_partition - 1,
        "line_number": F.when(in_first_file, line_offset).otherwise(0) + row_in_file,
    }
    return (
        with_partition_id(transform(ensure_parallelism(lines_df)))
        .repartitionById(len(boundaries) + 1, "_slice")
        .withColumns(numbering)
        .drop("_slice")
    )


def _array_literal(values: list, data_type: str) -> Column:
    """Build an array column from a single JSON literal, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
