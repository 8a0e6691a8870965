"""Spatial partitioning of training points into cells of bounded size.

Each group starts as a single cell. Oversized cells are split recursively along planes chosen from a
bounded sample of their points. The splits and the cells' bounding boxes are stored as tables and rows
are assigned to cells with joins, so neither table has to fit on one machine.

Sampling only affects cell boundaries. Bounding boxes are computed from all points, so searches stay exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from nearvote.functions.columns import evaluate_once
from nearvote.functions.vectors import to_matrix
from nearvote.operators.joins import LookupTable, apply_to_tiles
from nearvote.operators.search.distances import Distance
from nearvote.operators.search.tiles import build_kd_tree
from nearvote.settings import Limits
from nearvote.workspace import materialize, materialize_with_metrics

POINT = "_point"
# A query's search radius in position space, and its distance to the boundary of its cell.
REACH, MARGIN = "_reach", "_margin"
# A cell id is its path from the root, such as "0.17.4".
CELL, ROOT = "_cell", "0"
# The cell id that a persisted point's files are sorted by. That cell may have been split since the write.
FILED_UNDER = "_filed_under"
# Maximum number of probed cells to list in the filter used for file skipping.
MOST_LISTED_CELLS = 5000

ROW_OVERHEAD_BYTES = 48
SAMPLE_PER_CELL = 64
# Maximum depth of the decision tree for a single split.
MAX_STEPS = 24

# A split is an array-encoded decision tree: from node i, go to `_next[i]`, or `_next[i] + 1` if above `_cut[i]`.
SPLIT_FIELDS = [
    StructField("_axis", ArrayType(IntegerType())),
    StructField("_cut", ArrayType(DoubleType())),
    StructField("_next", ArrayType(IntegerType())),
    StructField("_steps", IntegerType()),
]


@dataclass(frozen=True)
class Cells:
    """An assignment of points to spatial cells.

    `points` has a `CELL` column, `boxes` holds each cell's size and bounding box, and `splits` apply in order.
    """

    points: DataFrame
    n_points: int
    by: tuple[str, ...]
    axes: int
    boxes: DataFrame | None = None
    splits: tuple[LookupTable, ...] = ()

    @classmethod
    def of(cls, points: DataFrame, by: Sequence[str], distance: Distance) -> Cells:
        """Partition rows by their `POINT`. Duplicate points cannot be split across cells, so cap them first."""
        return cls(_assign_root_cell(points).limit(0), 0, tuple(by), 0).extended(
            points, distance
        )[0]

    @property
    def keys(self) -> list[str]:
        return [*self.by, CELL]

    @property
    def depth(self) -> int:
        return max((split.stats["depth"] for split in self.splits), default=0)

    def extended(
        self, points: DataFrame, distance: Distance
    ) -> tuple[Cells, DataFrame]:
        """Add points, splitting only cells that become oversized. Also return the added rows with their `CELL`."""
        added, metrics = materialize_with_metrics(
            self.place(points), rows=F.count("*"), width=F.max(F.size(POINT))
        )
        if self.n_points and not metrics["rows"]:
            return self, added
        width = metrics["width"] or 0
        points = (
            self.points.drop(FILED_UNDER).unionByName(added) if self.n_points else added
        )
        cells = replace(
            self,
            points=points,
            n_points=self.n_points + metrics["rows"],
            axes=distance.axes(width),
        )
        max_rows = max(
            1,
            Limits.of(points.sparkSession).cell_bytes
            // (ROW_OVERHEAD_BYTES + 8 * width),
        )
        if self.splits:
            boxes = cells._merged(
                self.boxes.unionByName(cells._boxes_of(added)), self.keys
            )
            cells = cells._uncrowded(boxes, max_rows)
        elif cells.n_points > max_rows:
            cells = cells._uncrowded(cells._boxes_of(points), max_rows)
        return cells, added

    def divided(self, max_rows: int) -> Cells:
        """Split cells using a row limit below the default. Does nothing if the partitioning already has splits."""
        if self.splits or self.n_points <= max_rows:
            return self
        return self._uncrowded(self._boxes_of(self.points), max_rows)

    def place(self, rows: DataFrame) -> DataFrame:
        """Add the `CELL` containing each `POINT`. If present, `MARGIN` is capped at the distance to its boundary."""
        return self.descend(_assign_root_cell(rows))

    def descend(self, rows: DataFrame) -> DataFrame:
        """Reassign rows whose `CELL` has been split to the matching leaf cell."""
        for split in self.splits:
            rows = self._through(split, rows)
        return rows

    def within_reach(self, rows: DataFrame, order: float) -> DataFrame:
        """Replicate each row for every `CELL` whose bounding box is within `REACH` of its `POINT`."""
        coord_cols = [f"_at_{axis}" for axis in range(self.axes)]
        probes = _assign_root_cell(rows).selectExpr(
            "*", *[f"{POINT}[{axis}] AS {name}" for axis, name in enumerate(coord_cols)]
        )
        for child_boxes in self._parts:
            in_range = child_boxes.join(probes, self.keys).filter(
                f"{_box_distance_sql(self.axes, order)} <= {REACH}"
            )
            probes = in_range.select(
                *rows.columns, *coord_cols, F.col("_part").alias(CELL)
            )
        return probes.select(*rows.columns, CELL)

    def scan(
        self,
        rows: DataFrame,
        row_id: str,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Call `func(rows, points)` for each cell, on bounded shards of the rows assigned to it.

        The cell's points are replicated to every shard, so larger cells use larger shards.
        """
        points = self._points_for(rows)
        return apply_to_tiles(
            rows,
            points,
            self.n_points,
            self.keys,
            [row_id],
            func,
            schema,
            match_partners=True,
        )

    def _points_for(self, rows: DataFrame) -> DataFrame:
        """Return the points, filtered where possible so a small search avoids a full scan of a persisted index."""
        if FILED_UNDER not in self.points.columns:
            return self.points
        paths = [
            cell.split(".")
            for (cell,) in rows.select(CELL).distinct().take(MOST_LISTED_CELLS + 1)
        ]
        if len(paths) > MOST_LISTED_CELLS:
            return self.points
        path_prefixes = {
            ".".join(path[: depth + 1]) for path in paths for depth in range(len(path))
        }
        return self.points.filter(F.col(FILED_UNDER).isin(sorted(path_prefixes)))

    @cached_property
    def _parts(self) -> list[LookupTable]:
        """Bounding boxes of each cell's children, one table per depth. An unsplit cell is its own only child."""
        tables = []
        for depth in range(1, self.depth + 1):
            paths = {
                CELL: F.substring_index(CELL, ".", depth),
                "_part": F.substring_index(CELL, ".", depth + 1),
            }
            boxes = self.boxes.withColumns(paths)
            tables.append(
                LookupTable.of(
                    boxes
                    if depth == self.depth
                    else self._merged(boxes, [*self.keys, "_part"])
                )
            )
        return tables

    def _uncrowded(self, boxes: DataFrame, max_rows: int) -> Cells:
        """Split until no cell exceeds `max_rows` points, or the oversized cells contain only duplicates."""
        cells, n_cells = self, 0
        while (sizes := LookupTable.of(boxes, largest=F.max("_size"))).stats[
            "largest"
        ] > max_rows:
            if sizes.stats["rows"] == n_cells:
                break
            n_cells = sizes.stats["rows"]
            oversized = sizes.join(cells.points, self.keys).filter(
                F.col("_size") > max_rows
            )
            split = build_split_lookup(self._choose_cuts(oversized, max_rows))
            # Recomputing cell assignments is cheap, so only materialize them if the join needs a shuffle.
            assigned = self._through(split, cells.points)
            assigned = assigned if split.is_small else materialize(assigned)
            cells = replace(cells, points=assigned, splits=(*cells.splits, split))
            boxes = self._boxes_of(cells.points)
        return replace(cells, boxes=sizes.frame)

    def _choose_cuts(self, oversized: DataFrame, max_rows: int) -> DataFrame:
        """Compute one split per oversized cell.

        Child cells target half the row limit or less, so sampling error rarely pushes one over the limit.
        """
        limits = Limits.of(oversized.sparkSession)
        target_rows = F.greatest(
            F.lit(min(max_rows / 2, limits.shard_rows)),
            F.col("_size") / limits.cell_fanout,
        )
        rate = F.least(F.lit(1.0), SAMPLE_PER_CELL / target_rows)
        uniform_hash = F.pmod(F.xxhash64(*self.points.columns), F.lit(2**52)) / 2**52
        sample = oversized.filter(uniform_hash < rate).select(
            *self.keys, POINT, (target_rows * rate).alias("_most")
        )
        keys, axes = self.keys, self.axes
        schema = StructType([*sample.select(*keys).schema, *SPLIT_FIELDS])
        return sample.groupBy(*keys).applyInArrow(
            lambda table: _build_split_row(table, keys, axes), schema
        )

    def _through(self, split: LookupTable, rows: DataFrame) -> DataFrame:
        """Route each row through its cell's split tree, if any, and append the leaf index to its cell path."""
        value = f"get({POINT}, get(_axis, _slot))"
        threshold = "get(_cut, _slot)"
        step_exprs = {
            "_slot": F.expr(f"get(_next, _slot) + int(({value} > {threshold}) IS TRUE)")
        }
        if MARGIN in rows.columns:
            # A split on a null or non-position coordinate guarantees no separation, so the margin is zero.
            has_no_margin = f"get(_axis, _slot) >= {self.axes} OR ({value} IS NULL AND {threshold} < double('inf'))"
            step_exprs[MARGIN] = F.expr(
                f"least({MARGIN}, if({has_no_margin}, 0, abs({value} - {threshold})))"
            )
        routed = split.join(rows, self.keys, "left").withColumn("_slot", F.lit(0))
        for _ in range(split.stats["steps"] or 1):
            routed = routed.withColumns(step_exprs)
        return routed.withColumn(CELL, F.concat_ws(".", CELL, "_slot")).select(
            *rows.columns
        )

    def _boxes_of(self, points: DataFrame) -> DataFrame:
        bound_exprs = [
            f"{POINT}[{axis}] AS _{bound}_{axis}"
            for axis in range(self.axes)
            for bound in ("low", "high")
        ]
        return self._merged(
            points.selectExpr("*", "1L AS _size", *bound_exprs), self.keys
        )

    def _merged(self, boxes: DataFrame, keys: Sequence[str]) -> DataFrame:
        agg_specs = [
            (agg, f"_{bound}_{axis}")
            for axis in range(self.axes)
            for agg, bound in (("min", "low"), ("max", "high"))
        ]
        agg_exprs = [
            F.expr(f"{agg}({name}) AS {name}")
            for agg, name in [("sum", "_size"), *agg_specs]
        ]
        return boxes.groupBy(*keys).agg(*agg_exprs)


def build_split_lookup(splits: DataFrame) -> LookupTable:
    """Build a lookup table of `SPLIT_FIELDS` rows, with stats for the maximum tree `steps` and child cell `depth`."""
    depth = F.coalesce(F.max(F.size(F.split(CELL, r"\."))), F.lit(0))
    return LookupTable.of(splits, steps=F.max("_steps"), depth=depth)


def _assign_root_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumn(CELL, evaluate_once(F.lit(ROOT)))


def _box_distance_sql(axes: int, order: float) -> str:
    """Return SQL for the point-to-box distance. `greatest` skips nulls, so a null coordinate contributes zero."""
    gaps = [
        f"greatest(_low_{axis} - _at_{axis}, _at_{axis} - _high_{axis}, 0D)"
        for axis in range(axes)
    ]
    if order == 2:
        return f"sqrt({' + '.join(f'{gap} * {gap}' for gap in gaps)})"
    return " + ".join(gaps) if order == 1 else f"greatest(0D, {', '.join(gaps)})"


def _build_split_row(sample: pa.Table, keys: list[str], axes: int) -> pa.Table:
    """Build a k-d tree from one cell's sample and flatten it into a `SPLIT_FIELDS` row."""
    points = to_matrix(sample[POINT])
    max_leaf_size = max(1, round(sample["_most"][0].as_py()))
    root = build_kd_tree(
        points[:axes], max_leaf_size, max(1, max_leaf_size // 8), MAX_STEPS
    )
    if not root.halves:
        # Different points can share a position, such as parallel vectors under cosine distance.
        root = build_kd_tree(points, max_leaf_size, 1, MAX_STEPS)

    # A leaf points to itself, since no value is greater than its NaN threshold.
    nodes, next_indices = [(root, 0)], []
    for node_idx, (node, depth) in enumerate(nodes):
        next_indices.append(len(nodes) if node.halves else node_idx)
        nodes += [(child, depth + 1) for child in node.halves]
    return pa.table(
        {
            **{key: sample[key][:1] for key in keys},
            "_axis": pa.array([[node.axis for node, _ in nodes]], pa.list_(pa.int32())),
            "_cut": pa.array([[node.cut for node, _ in nodes]], pa.list_(pa.float64())),
            "_next": pa.array([next_indices], pa.list_(pa.int32())),
            "_steps": pa.array([nodes[-1][1]], pa.int32()),
        }
    )
