"""Test sampling, scaling, voting and scoring against hand-computed results."""

import math

import pytest
from pyspark.sql import functions as F

from nearvote.classifier import Classifier, classify
from nearvote.functions.columns import utc_date
from nearvote.functions.hashing import draw
from nearvote.functions.vectors import is_valid_vector
from nearvote.operators import metrics, profiles, sampling, voting
from nearvote.operators.baseline import predict_random_forest
from nearvote.operators.prototypes import compute_class_prototypes
from nearvote.operators.scaling import MinMaxScaler
from nearvote.operators.search import nearest
from nearvote.operators.validation import cross_validate
from nearvote.roles import Roles
from nearvote.workspace import materialize_with_metrics, create_small_df

SINGLE_FEATURE_ROLES = Roles("id", ["x"], "label")


@pytest.fixture
def training(spark):
    rows = [
        (1, 1.0, "b"),
        (2, -1.0, "a"),
        (3, 2.0, "a"),
        (4, -3.0, "b"),
        (5, 10.0, "c"),
    ]
    return create_small_df(spark, rows, "id long, x double, label string")


def at(spark, *values):
    return create_small_df(spark, list(enumerate(values)), "id long, x double")


def test_ties_break_by_lowest_id_then_best_ranked_label(spark, training):
    neighbors_df = nearest(training, at(spark, 0.0), SINGLE_FEATURE_ROLES, 9)
    votes_by_k = voting.votes_by_count(neighbors_df, [1, 2, 3, 4, 9]).collect()
    assert {row.neighbors: row.prediction for row in votes_by_k} == {
        1: "b",
        2: "b",
        3: "a",
        4: "b",
        9: "b",
    }
    assert classify(training, at(spark, 0.0), SINGLE_FEATURE_ROLES, 9).select(
        "prediction", "votes"
    ).first() == ("b", 2)


def test_weighted_vote_gives_exact_match_full_weight(spark, training):
    predictions = (
        voting.distance_weighted_vote(
            nearest(training, at(spark, 1.0, 0.0), SINGLE_FEATURE_ROLES, 3)
        )
        .orderBy("id")
        .collect()
    )
    assert [(row.prediction, row.share) for row in predictions] == [
        ("b", 1.0),
        ("a", 1.5 / 2.5),
    ]


def test_save_load_round_trip_preserves_predictions(spark, training, tmp_path):
    invalid_df = create_small_df(
        spark, [(6, math.inf, "c"), (7, 0.0, None)], "id long, x double, label string"
    )
    model = Classifier.fit(training.union(invalid_df), SINGLE_FEATURE_ROLES, k=3)
    queries_df = at(spark, 0.0, 30.0)
    model.save(str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    assert loaded.index.k == 3 and loaded.scaler.bounds == {"x": [-3.0, 10.0]}
    assert sorted(loaded.predict(queries_df).collect()) == sorted(
        model.predict(queries_df).collect()
    )


@pytest.mark.parametrize("classes", [1, 2])
def test_baseline_handles_few_classes_after_collecting_metrics(spark, classes):
    df = spark.range(40).selectExpr(
        "id", f"double(id % {classes}) AS x", f"id % {classes} AS label"
    )
    df, _ = materialize_with_metrics(df, count=F.count("*"))
    assert (
        predict_random_forest(df, df, SINGLE_FEATURE_ROLES)
        .filter("label = prediction")
        .count()
        == 40
    )


def test_scaler_does_not_clip_and_maps_constant_feature_to_zero(spark):
    schema = "x double, `odd name` double"
    scaler = MinMaxScaler.fit(
        create_small_df(spark, [(10.0, 7.0), (20.0, 7.0), (30.0, 7.0)], schema),
        ["x", "odd name"],
    )
    df = create_small_df(
        spark, [(0.0, 7.0), (40.0, 7.0), (20.0, 9.0), (None, 7.0)], schema
    )
    scaled = scaler.transform(df.withColumn("outside", scaler.is_outside())).collect()
    assert scaled == [
        (-0.5, 0.0, True),
        (1.5, 0.0, True),
        (0.5, 0.0, True),
        (None, 0.0, False),
    ]
    with pytest.raises(ValueError, match="without training rows"):
        MinMaxScaler.fit(df.limit(0), ["x"])


def test_class_report(spark):
    rows = [tuple(pair) for pair in "aa aa ab bb ba ca cd".split()]
    pairs_df = create_small_df(spark, rows, "label string, prediction string")
    assert sorted(metrics.class_report(pairs_df, "label").collect()) == [
        ("a", 3, 4, 2, 1 / 2, 2 / 3, 4 / 7, 3 / 7),
        ("b", 2, 2, 1, 1 / 2, 1 / 2, 1 / 2, 3 / 7),
        ("c", 2, 0, 0, 0.0, 0.0, 0.0, 3 / 7),
    ]
    assert math.isnan(
        metrics.class_scores(pairs_df, "label", f1_undefined=math.nan)
        .filter("label = 'c'")
        .first()
        .f1
    )
    assert metrics.accuracy(pairs_df.limit(0), "label").collect() == [(0, 0, 0.0)]


@pytest.mark.parametrize(
    "predicted, named",
    [([1, 2, 3, 4], 5), ([1, 2, 3, 4, 5, 6], 6), ([1, 2, 2, 3, 4, 5], 2)],
)
def test_alignment_error_reports_missing_extra_or_duplicate_id(
    spark, training, predicted, named
):
    predictions_df = create_small_df(
        spark, [(row_id, "a") for row_id in predicted], "id long, prediction string"
    )
    with pytest.raises(metrics.UnmatchedIdError, match=f"id {named}$"):
        metrics.align_predictions(predictions_df, training, "id")


@pytest.mark.parametrize(
    "options, message",
    [
        ({"folds": 1}, "two folds"),
        ({"metrics": ["recal"]}, "unknown metric"),
        ({"counts": [0, 1]}, "at least 1"),
        ({"fold_scheme": "random"}, "unknown fold scheme"),
    ],
)
def test_cross_validation_rejects_invalid_options(training, options, message):
    with pytest.raises(ValueError, match=message):
        cross_validate(training, SINGLE_FEATURE_ROLES, **options)


def test_sampling_hash_is_deterministic_per_id(spark):
    hashes = spark.range(4).select(draw("split", "id")).collect()
    assert [row[0] for row in hashes] == [3645766817, 3708983644, 151363207, 269144153]


def test_train_test_split_is_disjoint_and_complete(spark):
    splits = sampling.train_test_split(spark.range(80), spark.range(20, 100), "id")
    split_ids = [{row.id for row in df.collect()} for df in splits]
    train_features, train_labels, test_features, test_labels = split_ids
    assert sorted([*train_features, *test_features]) == list(range(80))
    assert sorted([*train_labels, *test_labels]) == list(range(20, 100))
    assert train_labels == train_features & set(range(20, 100))


@pytest.mark.parametrize(
    "ids, tested",
    [
        ((0, 150), [31, 31, 31, 31, 30]),
        ((0, 13), [3, 3, 3, 3, 3]),
        ((0, 1000, 100), [1, 0, 0, 0, 0]),
    ],
)
def test_range_fold_bounds_are_inclusive(spark, ids, tested):
    fold_sizes_df = (
        sampling.range_folds(spark.range(*ids), "id")
        .groupBy("fold")
        .agg(F.count_if("is_test"))
    )
    assert [size for _, size in sorted(fold_sizes_df.collect())] == tested


def test_median_handles_odd_and_even_counts_ties_and_missing_values(spark):
    groups = {
        "odd": [3, 1, 9],
        "even": [1, 2, 4, 9],
        "ties": [0, 0, 0, 5],
        "none": [None, math.nan],
    }
    df = create_small_df(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    medians = {
        row.name: row.median
        for row in profiles.describe_features(df, ["x"], ["name"]).collect()
    }
    assert medians == {"odd": 3.0, "even": 3.0, "ties": 0.0, "none": None}


def test_valid_vector_requires_expected_dimension_and_finite_values(spark):
    vectors = [
        [0, 0],
        None,
        [],
        [1],
        [1, 2, 3],
        [1, None],
        [math.nan, 1],
        [1, math.inf],
        [-math.inf, 1],
    ]
    flags_df = create_small_df(
        spark, [(vector,) for vector in vectors], "v array<float>"
    ).select(is_valid_vector(F.col("v"), 2))
    assert [row[0] for row in flags_df.collect()] == [True] + [False] * 8


def test_utc_date_ignores_session_time_zone(spark):
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps_df = auckland_session.sql(
        "SELECT timestamp_micros(col1) AS time FROM VALUES (-1L), (0L), (86399999999L)"
    )
    dates = [str(row[0]) for row in timestamps_df.select(utc_date("time")).collect()]
    assert dates == ["1969-12-31", "1970-01-01", "1970-01-01"]


def test_class_exceeding_shard_size_is_clustered_in_stages(spark):
    exprs = [
        "id",
        "array(id % 2 * 100 + id / 1000) AS point",
        "if(id = 0, 'lone', 'many') AS label",
    ]
    df = spark.range(900).selectExpr(*exprs)
    centers = compute_class_prototypes(
        df, Roles("id", "point", "label"), 2, shard_rows=100
    ).collect()
    summary = sorted(
        (row.label, round(row.center[0]), row.n_members) for row in centers
    )
    assert summary == [("lone", 0, 1), ("many", 0, 449), ("many", 100, 450)]


def test_duplicate_points_with_mixed_labels_get_majority_label_prototype(spark):
    distinct_df = spark.range(400).selectExpr(
        "id", "array(10 + id * 1D) AS point", "if(id < 200, 'few', 'most') AS label"
    )
    duplicates_df = spark.range(400, 2400).selectExpr(
        "id", "array(0D) AS point", "if(id % 3 = 0, 'few', 'most') AS label"
    )
    centers = compute_class_prototypes(
        distinct_df.union(duplicates_df), Roles("id", "point", "label"), 2
    ).collect()
    assert [row.label for row in centers if abs(row.center[0]) < 20] == ["most"]
