"""Tests for jobs whose tasks fail partway through and are retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from lakemover.operators.ordering import with_row_index
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(60_000, numPartitions=2).withColumn("part", F.col("id") % 3)


@pytest.fixture
def flaky_rows(rows):
    """The same data as `rows`, but each task's first attempt fails after emitting one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def test_row_index_stays_contiguous_after_task_retries(rows, flaky_rows):
    assert_same_rows(
        with_row_index(flaky_rows, ["id"]), rows.withColumn("position", F.col("id"))
    )
