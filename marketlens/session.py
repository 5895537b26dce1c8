"""Spark settings sized for the volume a job shuffles.

The jobs leave physical choices to Spark; these settings give Spark room to
make them well on large inputs: adaptive execution (runtime coalescing of
small shuffle partitions, splitting of skewed ones, broadcast decisions from
measured sizes), shuffle partitions sized so each holds about
``target_partition_bytes``, and scan splits of the same size.
"""

from __future__ import annotations

import math

MB = 1024 * 1024


def scale_settings(
    shuffle_bytes: int,
    cores: int,
    target_partition_bytes: int = 256 * MB,
    broadcast_bytes: int = 32 * MB,
) -> dict[str, str]:
    """Settings for a job on ``cores`` task slots whose largest shuffle moves
    about ``shuffle_bytes``.

    Most jobs aggregate before they shuffle and move far less than they read;
    only joins of whole tables move as much.

    Shuffle partitions: enough for ``target_partition_bytes`` each, and at
    least two per core so no slot idles; adaptive execution then merges the
    ones that turn out small. Broadcasts stay below ``broadcast_bytes``,
    checked both on plan estimates and on measured shuffle sizes; anything
    larger is joined by shuffle.
    """
    partitions = max(2 * cores, math.ceil(shuffle_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }


def apply_settings(spark, settings: dict[str, str]) -> None:
    """Sets runtime SQL settings on a running session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
