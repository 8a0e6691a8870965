"""Test iterative, learned and approximate jobs against brute-force results or their quality guarantees."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from nearvote.plans import evaluation, peers, preparation, runs, vectors
from nearvote.settings import Limits
from nearvote.sources.catalog import ALL_FUNDING_FEATURES, FUNDING_FEATURES
from tests import brute_force as brute
from tests.comparison import REFERENCE_QUERIES, run_sql
from tests.odd_tables import write_edge_case_tables

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(spark, data_dir)
    return data_dir


@pytest.fixture(params=["odd_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["odd_data", "small_data"])
def log_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=[Limits.cell_bytes, 120_000], ids=["one cell", "several cells"])
def cells(request, limits):
    limits(cell_bytes=request.param)


def test_stratified_folds_are_balanced_and_deterministic(spark, data):
    rows = preparation.stratified_folds(spark, data).collect()
    ids, _, statuses = brute.companies(data, FUNDING_FEATURES)
    assert sorted((row.company_id, row.status) for row in rows) == sorted(
        zip(ids, statuses)
    )
    fold_sizes = Counter((row.status, row.fold) for row in rows)
    assert {fold for _, fold in fold_sizes} == set(range(5))
    assert all(
        np.ptp([fold_sizes[status, fold] for fold in range(5)]) <= 1
        for status in set(statuses)
    )
    assert set(preparation.stratified_folds(spark, data).collect()) == set(rows)


def test_approximate_quantiles_are_within_rank_error(spark, data):
    rows = preparation.approx_feature_quantiles(spark, data).collect()
    assert len(rows) == 9 * 7
    companies = brute.read(data, "companies")
    for row in rows:
        values = np.array([company[row.feature] for company in companies], float)
        values = np.sort(values[np.isfinite(values)])
        ranks = np.flatnonzero(values == row.value) + 1
        assert row.n_values == len(values)
        assert (
            np.abs(ranks - row.percent / 100 * len(values)).min()
            <= 0.001 * len(values) + 1
        )


def test_bootstrap_intervals_agree_with_direct_resampling(spark, log_data):
    rows = runs.bootstrap_f1_intervals(spark, log_data).collect()
    report = run_sql(REFERENCE_QUERIES["run_class_report"], log_data).to_pylist()
    expected_f1 = {(row["run_id"], row["status"]): row["f1"] for row in report}
    assert {(row.run_id, row.status): row.f1 for row in rows} == pytest.approx(
        expected_f1
    )
    pairs_by_run = defaultdict(list)
    for cell in run_sql(REFERENCE_QUERIES["confusion_matrix"], log_data).to_pylist():
        pairs_by_run[cell["run_id"]] += [(cell["status"], cell["guess"])] * cell[
            "n_pairs"
        ]
    rng = np.random.default_rng(0)
    n_within_tolerance = 0
    for row in sorted(rows):
        is_positive = np.array(sorted(pairs_by_run[row.run_id])) == row.status
        resamples = is_positive[
            rng.integers(len(is_positive), size=(8000, len(is_positive)))
        ]
        f1 = (
            2
            * resamples.all(axis=2).sum(axis=1)
            / np.maximum(resamples.sum(axis=(1, 2)), 1)
        )
        bounds = np.quantile(f1, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf")
        n_within_tolerance += (
            bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]
        )
        assert 0 <= row.low <= row.high <= 1
    assert n_within_tolerance >= 0.98 * len(rows)


def _count_holdout_correct(ids, points, labels):
    is_train = brute.training_mask(ids)
    return (
        brute.predictions(
            points[is_train], ids[is_train], labels[is_train], points[~is_train]
        )
        == labels[~is_train]
    ).sum()


def test_forward_selection_matches_brute_force(spark, data):
    ids, points, statuses = brute.companies(data, ALL_FUNDING_FEATURES)
    points, n_test = (
        brute.scaled(points, points[brute.training_mask(ids)]),
        (~brute.training_mask(ids)).sum(),
    )
    selected, expected, best_score = [], [], 0
    while len(selected) < 9:
        candidates = [i for i in range(9) if i not in selected]
        scores = {
            i: _count_holdout_correct(ids, points[:, sorted([*selected, i])], statuses)
            for i in candidates
        }
        best_feature = max(scores, key=scores.get)
        if scores[best_feature] <= best_score:
            break
        selected, best_score = [*selected, best_feature], scores[best_feature]
        expected.append(
            (
                len(selected),
                ALL_FUNDING_FEATURES[best_feature],
                best_score,
                best_score / n_test,
            )
        )
    assert (
        sorted(map(tuple, evaluation.forward_feature_selection(spark, data).collect()))
        == expected
    )


def test_learned_weights_are_no_worse_than_baseline_weights(spark, data):
    rows = {
        row.feature: row
        for row in evaluation.learned_distance_weights(spark, data).collect()
    }
    weights = np.array([rows[name].weight for name in FUNDING_FEATURES])
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    ids, points, statuses = brute.companies(data, FUNDING_FEATURES)
    is_train = brute.training_mask(ids)
    points = brute.scaled(points, points[is_train])

    def count_leave_one_out_correct(feature_weights):
        neighbor_lists = brute.nearest_peer_indices(
            points[is_train] * feature_weights, ids[is_train], 5
        )
        return sum(
            brute.majority_label(statuses[is_train][neighbors]) == label
            for neighbors, label in zip(neighbor_lists, statuses[is_train])
        )

    assert count_leave_one_out_correct(weights) >= max(
        map(count_leave_one_out_correct, [np.ones(6) / 6, *(1 - np.eye(6)) / 5])
    )
    holdout_accuracy = (
        _count_holdout_correct(ids, points * weights, statuses) / (~is_train).sum()
    )
    assert {row.test_accuracy for row in rows.values()} == {holdout_accuracy}


def test_baseline_accuracy_is_comparable_to_knn(spark, data):
    rows = evaluation.learned_baseline_classifier(spark, data).collect()
    ids, points, statuses = brute.companies(data, FUNDING_FEATURES)
    is_train = brute.training_mask(ids)
    assert sorted((row.company_id, row.status) for row in rows) == sorted(
        zip(ids[~is_train], statuses[~is_train])
    )
    assert {row.prediction for row in rows} <= set(statuses[is_train])
    n_knn_correct = _count_holdout_correct(
        ids, brute.scaled(points, points[is_train]), statuses
    )
    assert sum(
        row.status == row.prediction for row in rows
    ) >= n_knn_correct - 0.04 * len(rows)


def test_mutual_neighbor_clusters_match_brute_force(spark, data):
    ids, points, _ = brute.companies(data, FUNDING_FEATURES, labelled=False)
    ids_by_point = defaultdict(list)
    for company_id, point in zip(ids, brute.scaled(points, points)):
        ids_by_point[tuple(point)].append(company_id)
    neighbor_lists = brute.nearest_peer_indices(
        np.array(list(ids_by_point)),
        [min(member_ids) for member_ids in ids_by_point.values()],
        5,
    )
    clusters = [set(member_ids) for member_ids in ids_by_point.values()]
    for i, neighbors in enumerate(neighbor_lists):
        for j in neighbors:
            if i in neighbor_lists[j] and clusters[i] is not clusters[j]:
                other_cluster = clusters[j]
                clusters[i] |= other_cluster
                clusters = [
                    clusters[i] if cluster is other_cluster else cluster
                    for cluster in clusters
                ]
    expected = [
        (company_id, min(cluster), len(cluster))
        for member_ids, cluster in zip(ids_by_point.values(), clusters)
        for company_id in member_ids
    ]
    assert sorted(
        map(tuple, peers.mutual_neighbor_clusters(spark, data).collect())
    ) == sorted(expected)


def test_label_spreading_matches_brute_force(spark, data):
    ids, points, labels = brute.load_vectors(data)
    neighbor_lists = brute.nearest_peer_indices(points, ids, 5)
    assignments = {i: (label, 0) for i, label in enumerate(labels) if label >= 0}
    for iteration in range(1, len(ids)):
        unlabelled = [i for i in range(len(ids)) if i not in assignments]
        neighbor_labels = {
            i: [assignments[j][0] for j in neighbor_lists[i] if j in assignments]
            for i in unlabelled
        }
        assignments |= {
            i: (brute.majority_label(votes), iteration)
            for i, votes in neighbor_labels.items()
            if votes
        }
    expected = [
        (vector_id, *assignments.get(i, (None, None)))
        for i, vector_id in enumerate(ids)
    ]
    assert sorted(map(tuple, vectors.label_spreading(spark, data).collect())) == sorted(
        expected
    )


def test_edited_nearest_neighbors_matches_brute_force(spark, data):
    ids, points, statuses = brute.companies(data, FUNDING_FEATURES)
    points = brute.scaled(points, points)
    remaining = np.arange(len(ids))
    removed = {}
    for iteration in range(1, len(ids)):
        for i, neighbors in zip(
            remaining, brute.nearest_peer_indices(points[remaining], ids[remaining], 5)
        ):
            votes = list(statuses[remaining[neighbors]])
            if votes.count(brute.majority_label(votes)) > votes.count(statuses[i]):
                removed[i] = (iteration, brute.majority_label(votes))
        if removed.keys().isdisjoint(remaining):
            break
        remaining = np.setdiff1d(remaining, list(removed))
    expected = [
        (company_id, statuses[i], *removed.get(i, (None, None)))
        for i, company_id in enumerate(ids)
    ]
    assert sorted(
        map(tuple, evaluation.edited_classifier(spark, data).collect())
    ) == sorted(expected)


def _validate_and_compute_recall(neighbors_by_id, data_dir, k, labelled_only):
    """Assert that each query has `k` distinct, eligible neighbors sorted by exact distance, and return recall@k."""
    ids, points, labels = brute.load_vectors(data_dir)
    assert set(neighbors_by_id) == set(ids[labels < 0] if labelled_only else ids)
    hits = 0
    for query_id, neighbor_ids in neighbors_by_id.items():
        is_candidate = labels >= 0 if labelled_only else ids != query_id
        distances = dict(
            zip(
                ids[is_candidate],
                brute.euclidean(points[ids == query_id][0], points[is_candidate]),
            )
        )
        pairs = [(distances[neighbor_id], neighbor_id) for neighbor_id in neighbor_ids]
        assert len(set(pairs)) == len(pairs) == k and pairs == sorted(pairs)
        hits += sum(
            distance <= np.partition(list(distances.values()), k - 1)[k - 1]
            for distance, _ in pairs
        )
    return hits / (k * len(neighbors_by_id))


@pytest.mark.parametrize(
    "job, k, among_labelled",
    [
        (vectors.approx_vector_neighbors, 10, True),
        (vectors.approx_neighbor_graph, 5, False),
    ],
)
def test_approximate_neighbors_meet_recall_target(
    spark, data, cells, job, k, among_labelled
):
    points_by_id = dict(zip(*brute.load_vectors(data)[:2]))
    neighbors_by_id = defaultdict(list)
    for row in sorted(job(spark, data).collect()):
        neighbors_by_id[row.vector_id].append(row.neighbor_id)
        assert row.rank == len(neighbors_by_id[row.vector_id])
        assert (
            row.distance
            == brute.euclidean(
                points_by_id[row.vector_id], [points_by_id[row.neighbor_id]]
            )[0]
        )
    assert (
        _validate_and_compute_recall(neighbors_by_id, data, k, among_labelled) >= 0.93
    )


def test_approximate_classification_closely_matches_exact_knn(spark, data, cells):
    rows = {
        row.vector_id: row
        for row in vectors.approx_vector_classification(spark, data).collect()
    }
    assert (
        _validate_and_compute_recall(
            {vector_id: row.neighbor_ids for vector_id, row in rows.items()},
            data,
            5,
            True,
        )
        >= 0.95
    )
    ids, points, labels = brute.load_vectors(data)
    labels_by_id = dict(zip(ids, labels))
    is_labelled = labels >= 0
    assert all(
        row.prediction == brute.majority_label(map(labels_by_id.get, row.neighbor_ids))
        for row in rows.values()
    )
    expected = brute.predictions(
        points[is_labelled], ids[is_labelled], labels[is_labelled], points[~is_labelled]
    )
    assert (
        np.mean(
            expected == [rows[vector_id].prediction for vector_id in ids[~is_labelled]]
        )
        >= 0.95
    )


def test_projected_classification_matches_brute_force(spark, data):
    rows = {
        row.vector_id: row
        for row in vectors.projected_vector_classification(spark, data).collect()
    }
    ids, points, labels = brute.load_vectors(data)
    is_labelled = labels >= 0
    _, singular_values, components = np.linalg.svd(
        points[is_labelled] - points[is_labelled].mean(axis=0), full_matrices=False
    )
    points = points @ components[:8].T
    expected = brute.predictions(
        points[is_labelled], ids[is_labelled], labels[is_labelled], points[~is_labelled]
    )
    assert (
        len(rows) == len(expected)
        and np.mean(
            expected == [rows[vector_id].prediction for vector_id in ids[~is_labelled]]
        )
        >= 0.99
    )
    (explained_variance_ratio,) = {row.kept_variance for row in rows.values()}
    assert explained_variance_ratio == pytest.approx(
        (singular_values[:8] ** 2).sum() / (singular_values**2).sum()
    )


def test_condensed_classifier_reduces_training_set_and_preserves_predictions(
    spark, data
):
    rows = {
        row.vector_id: row
        for row in vectors.condensed_classifier(spark, data).collect()
    }
    ids, points, labels = brute.load_vectors(data)
    ids, points, labels = ids[labels >= 0], points[labels >= 0], labels[labels >= 0]
    assert {vector_id: row.label for vector_id, row in rows.items()} == dict(
        zip(ids, labels)
    )
    is_retained = np.array([rows[vector_id].kept for vector_id in ids])
    assert is_retained.mean() <= 0.35
    expected = brute.predictions(points, ids, labels, points, k=1)
    assert (
        brute.predictions(
            points[is_retained], ids[is_retained], labels[is_retained], points, k=1
        )
        == expected
    ).all()


def test_prototypes_have_correct_member_counts_and_accuracy_comparable_to_knn(
    spark, data
):
    rows = sorted(vectors.class_prototypes(spark, data).collect())
    ids, points, labels = brute.load_vectors(data)
    is_train = (labels >= 0) & brute.training_mask(ids)
    is_test = (labels >= 0) & ~brute.training_mask(ids)
    assert {row.label for row in rows} == set(labels[is_train])
    for label in set(labels[is_train]):
        prototypes, members = [row for row in rows if row.label == label], points[
            is_train & (labels == label)
        ]
        assert [row.prototype_no - 1 for row in prototypes] == list(
            range(min(10, len(np.unique(members, axis=0))))
        )
        assignments = [
            brute.euclidean(member, [row.center for row in prototypes]).argmin()
            for member in members
        ]
        assert [row.n_members for row in prototypes] == np.bincount(
            assignments, minlength=len(prototypes)
        ).tolist()
    centers = np.array([row.center for row in rows])
    center_labels = np.array([row.label for row in rows])
    prototype_predictions = brute.predictions(
        centers, np.arange(len(rows)), center_labels, points[is_test], k=1
    )
    knn_predictions = brute.predictions(
        points[is_train], ids[is_train], labels[is_train], points[is_test]
    )
    assert (
        np.mean(prototype_predictions == labels[is_test])
        >= np.mean(knn_predictions == labels[is_test]) - 0.05
    )
