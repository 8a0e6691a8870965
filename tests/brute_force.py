"""Brute-force reference implementations for verifying the Spark code."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from nearvote.sources.catalog import table_path


def euclidean(query, points):
    return np.sqrt(
        sum((value - column) ** 2 for value, column in zip(query, np.transpose(points)))
    )


def top_k_indices(distances, ids, k):
    """Return the indices of the `k` smallest distances, breaking ties by lowest ID."""
    return np.lexsort((ids, distances))[:k]


def nearest_peer_indices(points, ids, k):
    """Return the indices of each point's `k` nearest neighbors, excluding the point itself."""
    return [
        [
            index
            for index in top_k_indices(euclidean(point, points), ids, k + 1)
            if index != point_index
        ][:k]
        for point_index, point in enumerate(points)
    ]


def majority_label(labels):
    labels = list(labels)
    return max(labels, key=labels.count)


def predictions(points, ids, labels, queries, k=5):
    return np.array(
        [
            majority_label(labels[top_k_indices(euclidean(query, points), ids, k)])
            for query in queries
        ]
    )


def hash_ids(salt, ids):
    return np.array(
        [
            int(hashlib.md5(f"{salt}:42:{value}".encode()).hexdigest()[:8], 16)
            for value in ids
        ]
    )


def training_mask(ids):
    return hash_ids("split", ids) < 2**31


def cross_validation(ids, points, labels, k):
    """Return 5-fold precision, recall and F1 per class, averaged over the folds whose test set contains the class."""
    scores = defaultdict(list)
    for test_mask in (hash_ids("fold", ids) % 5 == fold for fold in range(5)):
        scaled_points = scaled(points, points[~test_mask])
        y_true = labels[test_mask]
        y_pred = predictions(
            scaled_points[~test_mask],
            ids[~test_mask],
            labels[~test_mask],
            scaled_points[test_mask],
            k,
        )
        for label in set(y_true):
            is_actual = y_true == label
            is_predicted = y_pred == label
            tp = (is_actual & is_predicted).sum()
            support = is_actual.sum()
            n_predicted = is_predicted.sum()
            scores[label].append(
                (
                    tp / max(n_predicted, 1),
                    tp / support,
                    2 * tp / (support + n_predicted),
                )
            )
    return {label: np.mean(values, axis=0) for label, values in scores.items()}


def scaled(points, train_points):
    low = train_points.min(axis=0)
    high = train_points.max(axis=0)
    return np.where(
        high > low, (points - low) / np.where(high > low, high - low, 1), 0.0
    )


def read(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def _all_finite(values):
    return all(value is not None and math.isfinite(value) for value in values)


def companies(data_dir, features, labelled=True):
    """Return the IDs, feature vectors and statuses of the companies with finite features."""
    status_by_id = {
        row["company_id"]: row["status"] for row in read(data_dir, "company_labels")
    }
    rows = [
        (row["company_id"], [row[name] for name in features])
        for row in read(data_dir, "companies")
    ]
    rows = [
        (company_id, point, status_by_id.get(company_id))
        for company_id, point in rows
        if _all_finite(point)
    ]
    return map(
        np.array, zip(*[row for row in rows if row[2] is not None or not labelled])
    )


def load_vectors(data_dir):
    """Return the IDs, features and labels of the complete, finite vectors. Missing labels are encoded as -1."""
    rows = [
        row
        for row in read(data_dir, "feature_vectors")
        if len(row["features"] or []) == 32
    ]
    rows = [row for row in rows if _all_finite(row["features"])]
    labels = [-1 if row["label"] is None else row["label"] for row in rows]
    return (
        np.array([row["vector_id"] for row in rows]),
        np.array([row["features"] for row in rows]),
        np.array(labels),
    )
