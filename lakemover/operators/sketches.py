"""Two-stage aggregation for merging sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

_MERGE_GROUPS = 256


def group_by_partition_bucket(df: DataFrame) -> GroupedData:
    """Group rows into a fixed number of buckets by partition ID.

    A global aggregation sends every partition's sketch to a single task, which amounts to gigabytes for a
    table with a million splits. Merging within buckets first reduces that to a few hundred sketches.
    """
    return df.withColumn("_task_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_task_group"
    )
