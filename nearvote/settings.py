"""Size limits that control how work is partitioned. They affect speed and memory use, but never exact results."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.nearvote."


@dataclass(frozen=True)
class Limits:
    """Tuning limits. Each field can be overridden with the session config `spark.nearvote.<field>`."""

    cell_bytes: int = 48 << 20
    """A search cell is split when its training points exceed this size."""

    cell_fanout: int = 256
    """Approximate maximum number of child cells created by a single split."""

    shard_rows: int = 65_536
    """Approximate maximum rows per key sent to one task. A search cell larger than this uses its own size instead."""

    slab_changes: int = 2048
    """Number of consecutive changes per time bucket (slab) in a point-in-time search."""

    broadcast_bytes: int = 32 << 20
    """Maximum measured size at which a table is broadcast instead of shuffled."""

    batch_bytes: int = 16 << 30
    """Approximate maximum bytes of input files per streaming micro-batch."""

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        return cls(
            **{
                f.name: int(spark.conf.get(CONF_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            }
        )
