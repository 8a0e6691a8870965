"""Exact k-nearest-neighbour join.

1. Training rows with identical features are capped at the `k` lowest ids, since the rest can never be
   selected. This removes the largest source of skew before the search starts.
2. The remaining points are partitioned into cells of bounded size.
3. Each distinct query searches its home cell. Its k-th distance there is an upper bound on the true one.
4. It then probes only the other cells whose bounding box is within that bound, and the results are merged.

Cost scales with the sum of query and training rows rather than their product, unless there are so many
independent features that no cell can be pruned.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from nearvote.functions.columns import unique
from nearvote.functions.vectors import to_matrix
from nearvote.operators.ordering import first_rows
from nearvote.operators.search.cells import CELL, MARGIN, POINT, REACH, Cells
from nearvote.operators.search.distances import EUCLIDEAN, Distance, OverKnownFeatures
from nearvote.operators.search.tiles import Box, TileSearch, search_tree
from nearvote.roles import Roles
from nearvote.workspace import materialize

NEAREST = "nearest"
"""The column a search adds: an array of (distance, id, label) in rank order."""

# A tile's queries are processed in batches of this many values: coordinates or neighbours, whichever are more.
SLICE_VALUES = 1 << 18
# Every batch traverses the cell's whole tree, so in large cells a batch holds one query per this many points.
POINTS_PER_QUERY = 8
# Up to this many queries, a brute-force scan of a cell is cheaper than sorting its points and building a tree.
FEW_QUERIES = 64
# Sample one in this many points to get an initial bound on the k-th distance of a query with missing features.
BOUNDING_STEP = 16


def validate_neighbor_count(k: int) -> None:
    if k < 1:
        raise ValueError(f"the neighbour count must be at least 1, got {k}")


def top_k_neighbors(candidates: Column, k: int) -> Column:
    """Return the `k` nearest entries of a neighbour array, in rank order."""
    return F.slice(F.sort_array(candidates), 1, k)


@dataclass(frozen=True)
class NeighborIndex:
    """A reusable spatial index over training rows for k-nearest-neighbour searches."""

    roles: Roles
    k: int
    distance: Distance
    cells: Cells

    @classmethod
    def build(
        cls,
        training: DataFrame,
        roles: Roles,
        k: int,
        distance: Distance = EUCLIDEAN,
        by: Sequence[str] = (),
        thinned: bool = False,
    ) -> NeighborIndex:
        """Index rows with finite features. A query only matches rows with the same values in the `by` columns.

        Set `thinned` to skip a shuffle if rows with identical features are already capped at `k` per group.
        """
        validate_neighbor_count(k)
        if type(distance).reach is Distance.reach:
            warnings.warn(
                f"{type(distance).__name__} has no `reach`, so all pairs will be compared",
                stacklevel=2,
            )
        return cls(
            roles,
            k,
            distance,
            Cells.of(
                _select_candidates(training, roles, k, distance, by, thinned),
                by,
                distance,
            ),
        )

    def extended(self, training: DataFrame) -> tuple[NeighborIndex, DataFrame]:
        """Append rows with new ids. Return the updated index and the added rows in their indexed form."""
        points = _select_candidates(
            training, self.roles, self.k, self.distance, self.cells.by
        )
        cells, added = self.cells.extended(points, self.distance)
        return replace(self, cells=cells), added

    def search(
        self,
        queries: DataFrame,
        query_id: str | None = None,
        keep: Sequence[str] | None = None,
        tolerance: float = 0.0,
        within: Column | float = math.inf,
    ) -> DataFrame:
        """One row per query: its `keep` columns (all by default) and `NEAREST`, empty without training rows.

        With a `tolerance`, the search passes over cells, and boxes inside them, that could improve a query's
        k-th distance by no more than a factor of 1 + tolerance (Arya, Mount, Netanyahu, Silverman and Wu, 1998).
        The distances that it returns are always true.

        Neighbours beyond the distance `within` are left out. It must be the same for equal queries of a group.
        """
        keep = list(keep or queries.columns)
        query_id = query_id or self.roles.id
        by = self.cells.by
        probes = queries.select(
            *unique([*keep, *by, query_id]),
            self.distance.encode(self.roles.point()).alias(POINT),
            F.lit(within).cast("double").alias("_radius"),
            F.lit(tolerance).cast("double").alias("_tolerance"),
        )
        if not self.cells.splits:
            return self._scan(self.cells.place(probes), query_id, keep).select(
                *keep, NEAREST
            )

        assigned = self.cells.place(probes.withColumn(MARGIN, F.lit(math.inf)))
        passthrough_cols = unique([*keep, *by, POINT, CELL, MARGIN, "_tolerance"])
        if (
            isinstance(self.distance, OverKnownFeatures)
            and not tolerance
            and self._outweighs(queries)
        ):
            return self._improve(
                self._bounded(assigned, query_id, passthrough_cols)
            ).select(*keep, NEAREST)

        first_pass = self._scan(assigned, query_id, passthrough_cols)
        # Most queries' search radius stays inside their home cell. Their results are final, so drop their coordinates.
        is_final = F.col(REACH) < F.col(MARGIN)
        first_pass = materialize(
            first_pass.withColumn(POINT, F.when(~is_final, F.col(POINT)))
        )
        second_pass = self._improve(first_pass.filter(~is_final))
        return (
            first_pass.filter(is_final)
            .select(*keep, NEAREST)
            .unionByName(second_pass.select(*keep, NEAREST))
        )

    def _outweighs(self, queries: DataFrame) -> bool:
        """Check whether the points are more rows to shuffle than `k` neighbours from two cells for every query."""
        return self.cells.n_points > 2 * self.k * queries.count()

    def _bounded(self, probes: DataFrame, query_id: str, keep: list[str]) -> DataFrame:
        """Bound each probe's k-th distance from a sample, leaving `NEAREST` empty and no cell marked as searched.

        A query with missing features spans multiple cells, so a second pass over all points is needed anyway. The
        first pass then only has to provide an upper bound, and any `k` points give a valid one.
        """
        sample = self.cells.points.filter(F.xxhash64("_id") % BOUNDING_STEP == 0)
        sample_index = replace(
            self,
            cells=replace(
                self.cells, points=sample, n_points=self.cells.n_points // BOUNDING_STEP
            ),
        )
        return sample_index._scan(probes, query_id, keep).withColumns(
            {CELL: F.lit(""), NEAREST: F.slice(NEAREST, 1, 0)}
        )

    def _improve(self, pending: DataFrame) -> DataFrame:
        """Search the other cells within each query's `REACH` and merge the results into its `NEAREST`."""
        pending = materialize(
            pending.withColumn("_row", F.monotonically_increasing_id())
        )
        probe_cols = ["_row", *self.cells.by, POINT, "_radius", "_tolerance"]
        probes = pending.select(*probe_cols, REACH, F.col(CELL).alias("_home"))
        in_range = self.cells.within_reach(probes, self.distance.order)
        other_cell_probes = in_range.filter(F.col(CELL) != F.col("_home")).select(
            *probe_cols, CELL
        )
        # Each tile already limits its arrays to `k`, so shuffle them before exploding to avoid a sort in its task.
        cell_neighbors = (
            self._scan(other_cell_probes, "_row", ["_row"])
            .filter(F.size(NEAREST) > 0)
            .repartition("_row")
        )
        candidates = cell_neighbors.select("_row", F.explode(NEAREST).alias("_one"))
        top_k = (
            first_rows(candidates, ["_row"], ["_one"], self.k)
            .groupBy("_row")
            .agg(F.collect_list("_one").alias("_away"))
        )
        merged = F.coalesce(
            top_k_neighbors(F.concat(NEAREST, "_away"), self.k), NEAREST
        )
        return pending.join(top_k, "_row", "left").withColumn(NEAREST, merged)

    def _scan(self, probes: DataFrame, probe_id: str, keep: list[str]) -> DataFrame:
        """Search each probe's cell, adding the neighbours found there and the updated radius and reach."""
        point_schema = self.cells.points.schema
        neighbor_fields = [
            StructField(name[1:], point_schema[name].dataType)
            for name in ("_id", "_label")
            if name in point_schema.names
        ]
        result_fields = [
            StructField(
                NEAREST,
                ArrayType(
                    StructType(
                        [StructField("distance", DoubleType()), *neighbor_fields]
                    )
                ),
            ),
            StructField("_radius", DoubleType()),
            StructField(REACH, DoubleType()),
        ]
        search_tile = partial(_search_tile, k=self.k, distance=self.distance, keep=keep)
        schema = StructType([probes.schema[name] for name in keep] + result_fields)
        return self.cells.scan(probes, probe_id, search_tile, schema)


def _select_candidates(
    training: DataFrame,
    roles: Roles,
    k: int,
    distance: Distance,
    by: Sequence[str],
    thinned: bool = False,
) -> DataFrame:
    """Select the training rows that can be neighbours: the `k` lowest ids per group and distinct point."""
    label_cols = [F.col(roles.label).alias("_label")] if roles.label else []
    points = training.select(
        *by, roles.point().alias(POINT), F.col(roles.id).alias("_id"), *label_cols
    )
    if by:
        points = points.dropna(subset=list(by))
    if not thinned:
        # Using a hash as the first key lets the sort compare one number instead of whole arrays.
        points = first_rows(points, [F.xxhash64(*by, POINT), *by, POINT], ["_id"], k)
    return points.withColumn(POINT, distance.encode(F.col(POINT)))


class _SortedCell:
    """A cell's points sorted by id, so that breaking ties by array index selects the lowest id."""

    def __init__(self, points: pa.Table, k: int, distance: Distance):
        self._points = points
        self._order = pc.sort_indices(points["_id"])
        self.k = k
        self.distance = distance
        self.details = {
            name[1:]: points[name].take(self._order)
            for name in ("_id", "_label")
            if name in points.column_names
        }

    def __len__(self) -> int:
        return len(self._points)

    @cached_property
    def positions(self) -> np.ndarray:
        """The coordinates in id order, reordered in place one axis at a time to avoid a full copy."""
        positions = _get_coordinates(self._points, _width(self._points))
        order = self._order.to_numpy().astype(np.intp)
        for values in positions:
            values[:] = values[order]
        return positions

    @cached_property
    def tree(self) -> Box:
        return search_tree(self.positions, self.k, self.distance)


def _search_tile(
    probes: pa.Table, points: pa.Table, k: int, distance: Distance, keep: list[str]
) -> pa.Table:
    """Search a tile in batches so that working memory does not grow with the number of probes."""
    cell = _SortedCell(points, k, distance)
    batch_size = max(
        1, SLICE_VALUES // max(_width(probes), k), len(points) // POINTS_PER_QUERY
    )
    batches = [
        probes.slice(start, batch_size)
        for start in range(0, max(len(probes), 1), batch_size)
    ]
    with np.errstate(all="ignore"):
        return pa.concat_tables(_search_slice(batch, cell, keep) for batch in batches)


def _search_slice(batch: pa.Table, cell: _SortedCell, keep: list[str]) -> pa.Table:
    distance = cell.distance
    probes, inverse_idx = _deduplicate_probes(batch)
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    radius = probes["_radius"].to_numpy().copy()
    reach = np.full(len(probes), np.inf)
    for (
        probe_idx,
        query_coords,
        candidate_idx,
        positions,
        tree,
    ) in _group_by_known_features(probes, cell):
        tolerance = probes["_tolerance"].to_numpy()[probe_idx]
        search = TileSearch(
            positions,
            query_coords,
            probes["_radius"].to_numpy()[probe_idx],
            cell.k,
            distance,
        )
        query_idx, point_idx, distances = search.run(tolerance, tree)
        radius[probe_idx], reach[probe_idx] = search.radius, distance.reach(
            search.radius, query_coords
        ) / (1 + tolerance)
        matches.append((probe_idx[query_idx], candidate_idx[point_idx], distances))
    query_idx, point_idx, distances = map(np.concatenate, zip(*matches))
    order = query_idx.argsort(kind="stable")
    query_idx, point_idx, distances = (
        query_idx[order],
        point_idx[order],
        distances[order],
    )

    neighbors = pa.table(
        {
            "distance": distances,
            **{name: values.take(point_idx) for name, values in cell.details.items()},
        }
    )
    structs = pa.StructArray.from_arrays(
        [values.combine_chunks() for values in neighbors], neighbors.column_names
    )
    neighbor_lists = pa.ListArray.from_arrays(
        query_idx.searchsorted(np.arange(len(probes) + 1)).astype(np.int32), structs
    )
    result_cols = {
        NEAREST: neighbor_lists.take(inverse_idx),
        "_radius": radius[inverse_idx],
        REACH: reach[inverse_idx],
    }
    return pa.table({**{name: batch[name] for name in keep}, **result_cols})


def _deduplicate_probes(batch: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Deduplicate probes by point, returning the unique probes and each input row's index into them.

    Probes at the same point are assumed to have the same radius.
    """
    if not len(batch):
        return batch, np.empty(0, int)
    rows = np.ascontiguousarray(_get_coordinates(batch, _width(batch)).T)
    binary_keys = pa.Array.from_buffers(
        pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
    )
    inverse_idx = binary_keys.dictionary_encode().indices.to_numpy()
    first_idx = np.flatnonzero(np.diff(np.maximum.accumulate(inverse_idx), prepend=-1))
    return batch.select([POINT, "_radius", "_tolerance"]).take(first_idx), inverse_idx


def _group_by_known_features(probes: pa.Table, cell: _SortedCell) -> Iterator[tuple]:
    """Yield (probe indices, probe coordinates, point indices, point coordinates, tree) per pattern of null features."""
    if not len(probes) or not len(cell):
        return
    positions = cell.positions
    k = cell.k
    distance = cell.distance
    query_coords = _get_coordinates(probes, len(positions))
    is_known = ~np.isnan(query_coords)
    if np.isnan(positions.min()) or not (
        is_known.all() or isinstance(distance, OverKnownFeatures)
    ):
        raise ValueError(
            "a feature is null or NaN; filter such rows out before searching"
        )
    if is_known.all():
        yield np.arange(len(probes)), query_coords, np.arange(
            len(cell)
        ), positions, cell.tree
        return
    patterns, pattern_ids = np.unique(is_known.T, axis=0, return_inverse=True)
    for pattern_id in np.flatnonzero(patterns.any(axis=1)):
        axis_mask = patterns[pattern_id]
        probe_idx = np.flatnonzero(pattern_ids == pattern_id)
        queries = query_coords[axis_mask].take(probe_idx, axis=1)
        candidate_idx = _prefilter_points(positions[axis_mask], queries, k, distance)
        candidate_idx = candidate_idx[
            _first_k_per_position(positions[np.ix_(axis_mask, candidate_idx)], k)
        ]
        candidate_coords = positions[np.ix_(axis_mask, candidate_idx)]
        yield probe_idx, queries, candidate_idx, candidate_coords, search_tree(
            candidate_coords, k, distance, len(probe_idx)
        )


def _prefilter_points(
    positions: np.ndarray, queries: np.ndarray, k: int, distance: Distance
) -> np.ndarray:
    """Return indices of the points to build a tree from.

    With few queries, keep only the points within some query's k-th nearest distance.
    """
    if queries.shape[1] > FEW_QUERIES or positions.shape[1] <= k:
        return np.arange(positions.shape[1])
    is_candidate = np.zeros(positions.shape[1], bool)
    for query in queries.T:
        distances = distance.between(query[:, None], positions)
        is_candidate |= distances <= np.partition(distances, k - 1)[k - 1]
    return np.flatnonzero(is_candidate)


def _first_k_per_position(positions: np.ndarray, k: int) -> np.ndarray:
    """Return indices of the first `k` points at each distinct position.

    Dropping features can turn distinct points into duplicates, of which only the first `k` can be selected.
    """
    order = np.lexsort(positions)
    is_excess = (positions[:, order[k:]] == positions[:, order[:-k]]).all(axis=0)
    return np.sort(np.append(order[:k], order[k:][~is_excess]))


def _width(rows: pa.Table) -> int:
    return len(rows[POINT][0].as_py() or []) if len(rows) else 0


def _get_coordinates(rows: pa.Table, width: int) -> np.ndarray:
    if (pc.list_value_length(rows[POINT]).to_numpy() != width).any():
        raise ValueError(
            "feature arrays differ in length; filter such rows out before searching"
        )
    return to_matrix(rows[POINT])
