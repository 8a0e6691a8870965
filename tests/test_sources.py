"""Tests for reading exports and score files and for writing tables. All input lines, even malformed ones, are synthetic."""

import gzip
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from nearvote.functions import delimited
from nearvote.functions.numbers import parse_decimal, parse_money
from nearvote.sources.curves import (
    CurveFiles,
    read_curve_folder,
    read_curves,
    write_curves,
)
from nearvote.sources.export import (
    Export,
    Layout,
    MalformedLineError,
    raise_if_malformed,
)
from nearvote.sources.lines import read_lines
from nearvote.sources.tables import KeyedTable, Output, Table
from nearvote.workspace import LoopCheckpointer, get_shared_folder, create_small_df

LAYOUT = Layout(
    numbers={"amount": 1, "size": 2},
    texts={"name": 0, "kind": 3},
    label="kind",
    money=("amount",),
)


def apply_column_function(spark, func, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", func(F.col("text"))).collect())


def test_splits_delimited_fields(spark):
    expected = {
        "": [""],
        "a,,": ["a", "", ""],
        '"a,b",c': ["a,b", "c"],
        '"say ""hi"", ok",""': ['say "hi", ok', ""],
        '"q","c","""c""q"': ["q", "c", '"c"q'],
        ' "a,b" ,x""y': [' "a,b" ', 'x""y'],
        '\\,"\\",\té🚀 ': ["\\", "\\", "\té🚀 "],
        'a,"b': None,
        '"' + "x," * 50_000 + '",end': ["x," * 50_000, "end"],
    }
    assert apply_column_function(spark, delimited.fields, expected) == expected


def test_parses_decimals_and_money(spark):
    valid = {"7": 7.0, " -1.5e2\t": -150.0, "+.5": 0.5, "5.": 5.0}
    invalid = dict.fromkeys(
        ["", ".", "NaN", "Infinity", "1e999", "1d", "0x10", "1 2", "$1", "--", "٣"]
    )
    amounts = {'" 17,50,000 "': 1750000.0, "1,000.5": 1000.5, " -  ": 0.0, '" - "': 0.0}
    assert apply_column_function(
        spark, parse_decimal, valid | invalid | amounts
    ) == valid | invalid | dict.fromkeys(amounts)
    assert (
        apply_column_function(spark, parse_money, valid | invalid | amounts)
        == valid | invalid | amounts
    )


@pytest.fixture
def export(spark, tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "B.csv").write_bytes(
        b'name,amount,size,kind\r\n"One, Inc","1,000",2,\r\n\r\ntwo,-,"3",b'
    )
    (folder / "a é+%.csv").write_text('three,1,x,b\n"four,1,1,b\nfive,5,5,b,extra\n')
    (folder / "c.csv.gz").write_bytes(gzip.compress(b"six,6,6,a\n"))
    return Export.read(spark, str(folder), LAYOUT)


def test_every_input_line_is_loaded_or_quarantined(spark, export, tmp_path):
    output = Output(spark, str(tmp_path / "out"))
    export.store(output)
    assert sorted(export.store(output).collect()) == [
        (1, "One, Inc", 1000.0, 2.0, ""),
        (3, "two", 0.0, 3.0, "b"),
        (6, "five", 5.0, 5.0, "b"),
        (7, "six", 6.0, 6.0, "a"),
    ]
    assert output["features"].read().count() == output["labels"].read().count() == 4
    assert sorted(output["quarantine"].read().collect()) == [
        ("B.csv", 0, 1, "bad_number", 1, "name,amount,size,kind"),
        ("B.csv", 46, 3, "too_few_fields", None, ""),
        ("a é+%.csv", 0, 1, "bad_number", 2, "three,1,x,b"),
        ("a é+%.csv", 12, 2, "open_quote", None, '"four,1,1,b'),
    ]
    with pytest.raises(
        MalformedLineError, match="B.csv, line 1: bad_number in field 1"
    ):
        raise_if_malformed(export.malformed())


def test_preserves_line_order_and_offsets_across_file_splits(spark, tmp_path):
    lines = [f"{number},{'é' * (number % 11)}" for number in range(1500)]
    content = "\n".join(lines).encode()
    (tmp_path / "large.csv").write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    rows = read_lines(session, str(tmp_path)).orderBy("record_id").collect()
    assert [(row.record_id, row.line) for row in rows] == list(enumerate(lines))
    assert all(content.startswith(row.line.encode(), row.byte_offset) for row in rows)


def test_handles_nested_folders_and_all_line_endings(spark, tmp_path):
    contents = {
        "a.csv": b"one,1,1,a\rbroken\r\r",
        "2025/a.csv": b"two,2,2,a\r\nthree,3,3,a\n",
        "2025/q=1/a.csv.gz": gzip.compress(b"broken\rfour,4,4,a"),
        "empty.csv": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    export = Export.read(spark, str(tmp_path), LAYOUT)
    assert sorted(export.line_counts().collect()) == [
        ("2025/a.csv", 2, 2, 0, 0),
        ("2025/q=1/a.csv.gz", 2, 1, 1, 2),
        ("a.csv", 3, 1, 2, 4),
        ("empty.csv", 0, 0, 0, None),
    ]
    locations_df = export.malformed().select("file_name", "line_number", "byte_offset")
    assert sorted(locations_df.collect()) == [
        ("2025/q=1/a.csv.gz", 1, 0),
        ("a.csv", 2, 10),
        ("a.csv", 3, 17),
    ]


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_numbers_parquet_lines_across_partitions_with_skewed_file_sizes(
    spark, tmp_path, size
):
    file_name_expr = "if(id % 2 = 0, 'large', element_at(array('a', 'é', '🚀', 'ｚ'), int(id % 7 % 4 + 1)) || id % 11)"
    lines_df = spark.range(size).selectExpr(
        f"{file_name_expr} AS file_name", "xxhash64(id) AS byte_offset", "'' AS line"
    )
    lines_df.write.parquet(str(tmp_path / "lines.parquet"))
    rows = sorted(read_lines(spark, str(tmp_path / "lines.parquet")).collect())
    assert [row.record_id for row in rows] == list(range(size))
    by_file = groupby(rows, lambda row: row.file_name)
    assert all(
        row.line_number == number
        for _, file_rows in by_file
        for number, row in enumerate(file_rows, start=1)
    )


def test_parses_curve_files_and_reports_skipped_input(spark, tmp_path):
    (tmp_path / "7").mkdir()
    contents = {
        "f1.txt": "\n a , neighbors,a,b\r\n0.1,1,9,0.2\n0.3,2\nx,two,x,x\n\n 0.5\t,01,9,n/a\n",
        "recall.txt": "1,0.5\n2,0.6\n",
        "precision.txt": " \n",
    }
    for name, content in contents.items():
        (tmp_path / "7" / name).write_text(content)
    curves = CurveFiles.parse(read_curve_folder(spark, str(tmp_path)))
    assert sorted(curves.series().drop("path").collect()) == [
        (7, "f1.txt", 1, "a", 0.5),
        (7, "f1.txt", 1, "b", None),
    ]
    assert sorted(
        curves.skipped().select("file_name", "line_number", "reason").collect()
    ) == [
        ("f1.txt", 3, "superseded"),
        ("f1.txt", 4, "ragged_line"),
        ("f1.txt", 5, "bad_neighbors"),
        ("precision.txt", None, "empty_file"),
        ("recall.txt", None, "no_header"),
    ]


def test_curve_files_have_one_column_per_class(spark, tmp_path):
    rows = [(2, "a", 0.5), (1, "a", 0.25), (1, "A", 1.0), (2, "x,y", 0.0)]
    write_curves(
        create_small_df(spark, rows, "neighbors int, label string, f1 double"),
        "label",
        ["f1"],
        str(tmp_path),
    )
    assert (
        tmp_path / "f1.txt"
    ).read_text() == 'neighbors,A,a,"x,y"\n1,1.0,0.25,\n2,,0.5,0.0\n'


def test_curve_files_round_trip_all_class_names(spark, tmp_path):
    classes = [
        "",
        "closed",
        "closed ",
        "Operating",
        "operating",
        "x,y",
        '"',
        "two\r\nlines",
        "neighbors",
    ]
    rows = [
        (k, name, 1 / (k + 3e4 * i))
        for i, name in enumerate(classes)
        for k in (1, 10)
        if k != i
    ]
    write_curves(
        create_small_df(spark, rows, "neighbors int, label string, f1 double"),
        "label",
        ["f1"],
        str(tmp_path),
    )
    assert sorted(
        read_curves(spark, str(tmp_path)).drop("file_name").collect()
    ) == sorted(rows)


def test_loop_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpoint = LoopCheckpointer()
    first_df = checkpoint(spark.range(3))
    folder = Path(first_df.inputFiles()[0].removeprefix("file://")).parent
    assert (
        folder.exists()
        and checkpoint(first_df.union(first_df)).count() == 6
        and not folder.exists()
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8, numPartitions=4).selectExpr(
                "if(id = 7, raise_error('stopped'), id) AS id"
            )
        )
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert Table(spark, str(tmp_path)).read().count() == 5


def test_merge_handles_replays_out_of_order_versions_and_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        Table(spark, str(tmp_path)), ["key"], ["version"], compact_after=2
    )
    batches = [[(1, 5), (2, 1)], [(1, 3), (2, 2), (2, 2)], [(3, 1)], [(2, 1), (3, 4)]]
    for batch_id in (0, 1, 1, 2, 3, 0):
        keyed_table.merge(
            create_small_df(spark, batches[batch_id], "key int, version int"),
            f"batch-{batch_id}",
        )
    assert sorted(keyed_table.read().collect()) == [(1, 5), (2, 2), (3, 4)]
    assert [commit.tag for commit in keyed_table.table.current()] == [
        "compacted",
        "batch-3",
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
