"""Streaming job implementations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearvote.classifier import Classifier
from nearvote.functions.columns import utc_date
from nearvote.functions.numbers import all_finite
from nearvote.operators.changes import join_subsequent_events
from nearvote.operators.joins import LookupTable
from nearvote.operators.metrics import with_accuracy
from nearvote.operators.scaling import feature_bounds, merge_bounds
from nearvote.operators.search import NEAREST, answered
from nearvote.operators.voting import PREDICTION
from nearvote.sources.catalog import COMPANY_ROLES, FUNDING_FEATURES
from nearvote.sources.export import INVESTMENTS_LAYOUT, Layout
from nearvote.sources.lines import POSITION_COLUMNS, number_text_lines
from nearvote.sources.stores import BUCKET, CompanyStore, company_bucket, is_in_buckets
from nearvote.sources.tables import KeyedTable, Output
from nearvote.streaming.job import StreamJob
from nearvote.streaming.ledger import DeduplicationStore
from nearvote.workspace import materialize


class LineIngest(StreamJob):
    """Parses export lines into the `records` table and routes malformed lines to `quarantine`."""

    def __init__(self, output: Output, layout: Layout = INVESTMENTS_LAYOUT):
        super().__init__(output)
        self._layout = layout
        self._records = output["records"]

    def process(self, batch_df, tag):
        parsed_df = materialize(self._parse(batch_df))
        malformed_df = parsed_df.filter("reason IS NOT NULL").select(
            *POSITION_COLUMNS, "reason", "bad_field", "line"
        )
        self.output["quarantine"].append(malformed_df, tag)
        self._records.append(
            parsed_df.filter("reason IS NULL").select(
                *POSITION_COLUMNS, *self._layout.columns
            ),
            tag,
        )

    def result(self):
        return self._records.read()

    def _parse(self, batch_df: DataFrame) -> DataFrame:
        return self._layout.parse(batch_df)


class TextIngest(LineIngest):
    """A `LineIngest` for text files streamed by `read_text_stream`."""

    def _parse(self, batch_df):
        return number_text_lines(batch_df, self._layout.parse)


class RequestScoring(StreamJob):
    """Scores each request once into the `predictions` table, routing those with non-finite features to `quarantine`."""

    def __init__(self, output: Output, model: Classifier):
        super().__init__(output)
        self._model = model
        self._predictions = output["predictions"]
        self._requests = DeduplicationStore(
            output["requests"], ["request_id"], "requested_at"
        )

    def process(self, batch_df, tag):
        requests_df = self._requests.admit(batch_df, tag).new
        self.output["quarantine"].append(
            requests_df.filter(~all_finite(FUNDING_FEATURES)), tag
        )
        queries_df = requests_df.filter(all_finite(FUNDING_FEATURES)).select(
            "request_id", "requested_at", *FUNDING_FEATURES
        )
        nearest_distance = F.get(f"{NEAREST}.distance", 0).alias("nearest_distance")
        predictions_df = answered(self._model.predict(queries_df, "request_id"))
        self._predictions.append(
            predictions_df.select(
                "request_id", "requested_at", PREDICTION, nearest_distance
            ),
            tag,
        )

    def result(self):
        return self._predictions.read()


class ScalerBounds(StreamJob):
    """Upserts updates into the `companies` table and publishes the `bounds` table after every batch.

    A feature's range can shrink when the record holding its min or max changes, so bounds are stored per
    company bucket and each batch recomputes only the buckets it affects.
    """

    def __init__(self, output: Output, companies: DataFrame):
        super().__init__(output)
        self._companies = CompanyStore(output["companies"])
        self._bounds = output["bounds"]
        self._companies.start_from(companies)

    def process(self, batch_df, tag):
        self._companies.merge(batch_df, tag)
        bucket_bounds_df = self.output["bucket_bounds"].resume(
            tag, lambda: self._bucket_bounds(batch_df)
        )
        self._bounds.resume(
            tag, lambda: merge_bounds(bucket_bounds_df, FUNDING_FEATURES)
        )

    def result(self):
        return self._bounds.read()

    def _bucket_bounds(self, batch_df: DataFrame) -> DataFrame:
        def compute_bounds(buckets: list[int] | None) -> DataFrame:
            examples_df = COMPANY_ROLES.examples(
                self._companies.read(buckets)
            ).withColumn(BUCKET, company_bucket())
            return feature_bounds(examples_df, FUNDING_FEATURES, [BUCKET])

        bounds_table = self.output["bucket_bounds"]
        if not bounds_table.commits():
            return compute_bounds(None)
        affected_buckets = [
            bucket
            for (bucket,) in batch_df.select(company_bucket()).distinct().collect()
        ]
        return (
            bounds_table.read()
            .filter(~is_in_buckets(affected_buckets))
            .unionByName(compute_bounds(affected_buckets))
        )


class DailyAccuracy(StreamJob):
    """Maintains each run's accuracy per UTC day in the `daily` table. A batch upserts only the days it affects."""

    KEYS = ["run_id", "day"]

    def __init__(self, output: Output, labels: DataFrame):
        super().__init__(output)
        self._labels = labels.filter("status IS NOT NULL")
        self._guesses = DeduplicationStore(
            output["guesses"], ["run_id", "company_id"], "logged_at"
        )
        # A day's count only increases, so the row with the highest count is the latest.
        self._daily = KeyedTable(output["daily"], self.KEYS, ["n_pairs"])

    def process(self, batch_df, tag):
        predictions_df = self._guesses.admit(_guesses(batch_df), tag).new
        company_lookup = LookupTable.of(predictions_df.select("company_id").distinct())
        label_lookup = LookupTable.of(
            company_lookup.join(self._labels, ["company_id"], "left_semi")
        )
        counts_df = (
            label_lookup.join(predictions_df, ["company_id"])
            .groupBy("run_id", utc_date("logged_at").alias("day"))
            .agg(
                F.count("*").alias("n_pairs"),
                F.count_if(F.col("guess") == F.col("status")).alias("n_correct"),
            )
        )
        if self._daily.table.commits():
            counts_df = materialize(counts_df)
            previous_counts_df = (
                self._daily.read()
                .join(counts_df, self.KEYS, "left_semi")
                .select(*counts_df.columns)
            )
            sums = [F.sum(name).alias(name) for name in ("n_pairs", "n_correct")]
            counts_df = (
                counts_df.unionByName(previous_counts_df).groupBy(*self.KEYS).agg(*sums)
            )
        self._daily.merge(with_accuracy(counts_df, "n_pairs"), tag)

    def result(self):
        return self._daily.read()


class OutcomeMatch(StreamJob):
    """Joins each prediction to the statuses reported for its company in the following `within` interval.

    Each pair is written to the `matches` table by the batch that delivers the second of its two events to arrive.
    """

    def __init__(self, output: Output, within: timedelta = timedelta(hours=168)):
        super().__init__(output)
        self._within = within
        self._matches = output["matches"]
        self._guesses = DeduplicationStore(
            output["guesses"], ["run_id", "company_id"], "logged_at"
        )
        self._reports = DeduplicationStore(
            output["reports"], ["update_id"], "updated_at"
        )

    @staticmethod
    def events(predictions_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Union the prediction and update streams into this job's input stream."""
        reports_df = _reports(updates_df.filter("NOT is_delete"))
        return _guesses(predictions_df).unionByName(
            reports_df, allowMissingColumns=True
        )

    def process(self, batch_df, tag):
        prediction_batch = self._guesses.admit(_guesses(batch_df), tag)
        report_batch = self._reports.admit(_reports(batch_df), tag)
        previous_predictions_df = prediction_batch.earlier_near(
            report_batch, before=self._within
        )
        previous_reports_df = report_batch.earlier_near(
            prediction_batch, after=self._within
        )
        matches_df = self._match(
            prediction_batch.new, report_batch.new.unionByName(previous_reports_df)
        )
        self._matches.append(
            matches_df.unionByName(
                self._match(previous_predictions_df, report_batch.new)
            ),
            tag,
        )

    def result(self):
        return self._matches.read()

    def _match(self, predictions_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        pairs_df = join_subsequent_events(
            predictions_df,
            reports_df,
            "company_id",
            "logged_at",
            "updated_at",
            self._within,
        )
        return pairs_df.selectExpr(
            "run_id",
            "company_id",
            "update_id",
            "guess",
            "status",
            "guess = status AS is_right",
        )


def _guesses(log_df: DataFrame) -> DataFrame:
    return log_df.filter("guess IS NOT NULL").select(
        "run_id", "company_id", "guess", "logged_at"
    )


def _reports(updates_df: DataFrame) -> DataFrame:
    return updates_df.filter("status IS NOT NULL").select(
        "update_id", "company_id", "status", "updated_at"
    )
