"""Streaming jobs produce the same result when interrupted mid-batch and restarted."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from nearvote.classifier import Classifier
from nearvote.plans.inputs import load_training_companies
from nearvote.plans.registry import JOBS
from nearvote.sources.catalog import COMPANY_ROLES, SCHEMAS, load
from nearvote.sources.tables import Output, Table
from nearvote.streaming.jobs import (
    DailyAccuracy,
    LineIngest,
    OutcomeMatch,
    RequestScoring,
    TextIngest,
)
from nearvote.streaming.ledger import MAX_FOLDERS, DeduplicationStore
from nearvote.streaming.sources import read_parquet_stream, read_text_stream
from nearvote.workspace import create_small_df
from tests.brute_force import read
from tests.comparison import REFERENCE_QUERIES, assert_matches_sql


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_output_is_exactly_once_after_failure_at_any_commit(
    spark, small_data, tmp_path, monkeypatch, name
):
    original_commit = Table._commit
    interrupted_paths = []

    def commit_then_fail(table, df, kind, tag, *partition_by):
        commit_result = original_commit(table, df, kind, tag, *partition_by)
        if tag == "batch1":
            interrupted_paths.append(table.path)
            raise InterruptedError("stopped on purpose")
        return commit_result

    monkeypatch.setattr(Table, "_commit", commit_then_fail)
    result_df = None
    while result_df is None and len(interrupted_paths) == len(set(interrupted_paths)):
        try:
            result_df = JOBS[name](spark, small_data, str(tmp_path))
        except StreamingQueryException as error:
            assert "stopped on purpose" in str(error)
    assert interrupted_paths and result_df is not None
    assert_matches_sql(result_df, REFERENCE_QUERIES[name], small_data)

    input_counts = {
        "stream_line_ingest": len(read(small_data, "investment_lines")),
        "stream_request_scoring": len(
            {row["request_id"] for row in read(small_data, "scoring_requests")}
        ),
    }
    if name in input_counts:
        assert (
            result_df.count()
            + Output(spark, str(tmp_path))["quarantine"].read().count()
            == input_counts[name]
        )


def test_rejects_existing_output_without_checkpoint(spark, tmp_path):
    output = Output(spark, str(tmp_path / "out"))
    output["records"].append(spark.range(1), "batch0")
    with pytest.raises(ValueError, match="without its checkpoint"):
        LineIngest(output).start(
            read_parquet_stream(spark, str(tmp_path), "investment_lines")
        )


def _run_in_two_increments(job, data_dir, table_name, input_dir):
    df = load(job.output.spark, data_dir, table_name)
    for increment_df in (df.filter("hash(*) > 0"), df):
        increment_df.write.mode("append").parquet(input_dir)
        result_df = job.catch_up(
            read_parquet_stream(job.output.spark, input_dir, table_name)
        )
    return result_df


def test_redelivered_requests_are_scored_only_once(spark, small_data, tmp_path):
    model = Classifier.fit(load_training_companies(spark, small_data), COMPANY_ROLES)
    job = RequestScoring(Output(spark, str(tmp_path / "out")), model)
    result_df = _run_in_two_increments(
        job, small_data, "scoring_requests", str(tmp_path / "in")
    )
    assert_matches_sql(
        result_df, REFERENCE_QUERIES["stream_request_scoring"], small_data
    )


def test_daily_accuracy_counts_late_predictions_and_ignores_duplicates(
    spark, small_data, tmp_path
):
    job = DailyAccuracy(
        Output(spark, str(tmp_path / "out")), load(spark, small_data, "company_labels")
    )
    result_df = _run_in_two_increments(
        job, small_data, "logged_predictions", str(tmp_path / "in")
    )
    assert_matches_sql(
        result_df, REFERENCE_QUERIES["stream_daily_accuracy"], small_data
    )


def test_outcome_match_respects_window_boundaries_in_either_arrival_order(
    spark, tmp_path
):
    start = datetime(2025, 1, 1, tzinfo=UTC)
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    delays = [timedelta(), microsecond, week, week + microsecond]
    updates = [
        (update_id, 1, start + delay, False, *[None] * 7, "closed")
        for update_id, delay in enumerate(delays)
    ]
    predictions = [(run_id, 1, None, "closed", 1.0, start) for run_id in (10, 11)]
    output = Output(spark, str(tmp_path / "out"))

    def append_and_process(**tables):
        for table, rows in tables.items():
            create_small_df(spark, rows, SCHEMAS[table]).coalesce(1).write.mode(
                "append"
            ).parquet(str(tmp_path / table))
        events_df = OutcomeMatch.events(
            *[
                read_parquet_stream(spark, str(tmp_path / table), table)
                for table in tables
            ]
        )
        return sorted(
            OutcomeMatch(output)
            .catch_up(events_df)
            .select("run_id", "update_id")
            .collect()
        )

    assert (
        append_and_process(logged_predictions=predictions[:1], company_updates=[]) == []
    )
    assert append_and_process(logged_predictions=[], company_updates=updates[2:]) == [
        (10, 2)
    ]
    assert append_and_process(
        logged_predictions=predictions * 2, company_updates=updates
    ) == [(10, 1), (10, 2), (11, 1), (11, 2)]


def test_deduplication_reads_bounded_number_of_files_with_late_rows(spark, tmp_path):
    start = datetime(2025, 1, 2, tzinfo=UTC)
    new_ids = []
    files_read = []
    dedup_store = DeduplicationStore(Table(spark, str(tmp_path)), ["id"], "at")
    for batch_id in range(20):
        on_time = (batch_id, start + timedelta(days=3 * batch_id))
        late = (100 + batch_id, start)
        duplicate = (100, start)
        dedup_result = dedup_store.admit(
            create_small_df(spark, [on_time, late, duplicate], "id int, at timestamp"),
            f"batch{batch_id}",
        )
        new_ids += [row.id for row in dedup_result.new.collect()]
        files_read.append(
            len(dedup_result.earlier_in(dedup_result.periods).inputFiles())
        )
    assert sorted(new_ids) == [*range(20), *range(100, 120)]
    assert max(files_read[10:]) <= max(files_read[:10]) + 1 <= 2 * MAX_FOLDERS


def test_text_files_are_ingested_as_they_arrive(spark, tmp_path):
    input_dir = tmp_path / "in"
    line = ",".join(["1"] * 34)
    job = TextIngest(Output(spark, str(tmp_path / "out")))
    for day in ("monday", "tuesday"):
        (input_dir / day).mkdir(parents=True)
        (input_dir / day / "a.csv").write_text(f"header\n{line}\n")
        result_df = job.catch_up(read_text_stream(spark, str(input_dir)))
    assert sorted(result_df.select("file_name", "byte_offset").collect()) == [
        ("monday/a.csv", 7),
        ("tuesday/a.csv", 7),
    ]
    assert job.output["quarantine"].read().count() == 2
