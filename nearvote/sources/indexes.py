"""Persistence for neighbour indexes, so that later jobs can reopen, search and extend them.

Each save or extension writes its Parquet files to a new subdirectory, then commits a manifest that lists
all files of the index. Readers see the previous snapshot until the manifest is committed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearvote.operators.search import NeighborIndex
from nearvote.operators.search.cells import CELL, FILED_UNDER, Cells, build_split_lookup
from nearvote.operators.search.distances import (
    Cosine,
    Distance,
    Minkowski,
    RotatedEuclidean,
)
from nearvote.roles import Roles
from nearvote.sources.tables import Table
from nearvote.workspace import create_small_df

BUILT_IN_DISTANCES = {
    distance_cls.__name__: distance_cls
    for distance_cls in (Minkowski, Cosine, RotatedEuclidean)
}


@dataclass(frozen=True)
class StoredIndex:
    path: str
    index: NeighborIndex
    manifest: dict[str, Any]

    @property
    def notes(self) -> dict[str, Any]:
        """User metadata that was saved with the index."""
        return self.manifest["notes"]

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return bool(_get_manifest_table(spark, path).commits())

    @staticmethod
    def save(index: NeighborIndex, path: str, **metadata: Any) -> None:
        manifest = {
            "roles": asdict(index.roles),
            "k": index.k,
            "by": index.cells.by,
            "distance": _serialize_distance(index.distance),
            "notes": metadata,
            "points": [],
            "extensions": [],
        }
        _commit(path, manifest, index.cells, index.cells.points)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, distance: Distance | None = None
    ) -> StoredIndex:
        """Load the index at `path`. Code is not serialized, so a custom `distance` must be passed in again."""
        manifest = json.loads(_get_manifest_table(spark, path).read().first().manifest)
        distance_name = manifest["distance"]["kind"]
        distance_params = manifest["distance"]["settings"]
        if distance is None and distance_name in BUILT_IN_DISTANCES:
            distance = BUILT_IN_DISTANCES[distance_name](**distance_params)
        if distance is None or _serialize_distance(distance) != manifest["distance"]:
            raise ValueError(
                f"{path} must be opened with the distance it was built with: {distance_name} {distance_params}"
            )
        points_df = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *[f"{path}/{subdir}" for subdir in manifest["points"]]
        )
        cells = Cells(
            points_df, manifest["n_points"], tuple(manifest["by"]), manifest["axes"]
        )
        if manifest["depth"]:
            splits_df = spark.read.parquet(f"{path}/{manifest['splits']}")
            depths = range(1, manifest["depth"] + 1)
            splits = tuple(
                build_split_lookup(
                    splits_df.filter(F.size(F.split(CELL, r"\.")) == depth)
                )
                for depth in depths
            )
            cells = replace(
                cells,
                boxes=spark.read.parquet(f"{path}/{manifest['boxes']}"),
                splits=splits,
            )
            assigned_df = points_df.withColumn(FILED_UNDER, F.col(CELL))
            cells = replace(
                cells,
                points=(
                    cells.descend(assigned_df)
                    if manifest["extensions"]
                    else assigned_df
                ),
            )
        return cls(
            path,
            NeighborIndex(Roles(**manifest["roles"]), manifest["k"], distance, cells),
            manifest,
        )

    def extend(self, training_df: DataFrame, idempotency_key: str) -> StoredIndex:
        """Append rows with new IDs, unless `idempotency_key` was already applied. Stored points are not rewritten."""
        if idempotency_key in self.manifest["extensions"]:
            return self
        index, new_points_df = self.index.extended(training_df)
        _commit(
            self.path,
            {
                **self.manifest,
                "extensions": [*self.manifest["extensions"], idempotency_key],
            },
            index.cells,
            new_points_df,
        )
        return self.open(training_df.sparkSession, self.path)


def _serialize_distance(distance: Distance) -> dict[str, Any]:
    return json.loads(
        json.dumps(
            {"kind": type(distance).__name__, "settings": vars(distance)}, default=repr
        )
    )


def _get_manifest_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path}/manifest")


def _commit(
    path: str, manifest: dict[str, Any], cells: Cells, new_points_df: DataFrame
) -> None:
    spark = new_points_df.sparkSession
    subdir = f"data/{uuid.uuid4().hex}"
    if cells.depth:
        new_points_df = new_points_df.repartitionByRange(
            CELL, *cells.by
        ).sortWithinPartitions(CELL)
    new_points_df.write.parquet(f"{path}/{subdir}/points")
    manifest = {
        **manifest,
        "points": [*manifest["points"], f"{subdir}/points"],
        "schema": new_points_df.schema.jsonValue(),
        "n_points": cells.n_points,
        "axes": cells.axes,
        "depth": cells.depth,
    }
    if cells.depth:
        splits_df = reduce(
            DataFrame.unionByName, [split.frame for split in cells.splits]
        )
        for name, df in (("splits", splits_df), ("boxes", cells.boxes)):
            df.write.parquet(f"{path}/{subdir}/{name}")
            manifest[name] = f"{subdir}/{name}"
    _get_manifest_table(spark, path).replace(
        create_small_df(spark, [(json.dumps(manifest),)], "manifest string")
    )
