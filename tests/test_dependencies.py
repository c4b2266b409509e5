"""Test that dependency reports never broadcast a large catalog's object names, even when small on disk."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakemover.catalog import dependencies
from lakemover.operators import graphs
from lakemover.operators.frames import stage
from tests.support import bag, physical_plan

DATABASE_COUNT = 60_000


@pytest.fixture(scope="module")
def objects(spark):
    """Build a catalog where, in each database, view o2 depends on view o1, which depends on table o0."""
    levels_df = spark.range(3 * DATABASE_COUNT).selectExpr(
        "concat('d', id DIV 3) AS database_name", "id % 3 AS level"
    )
    catalog_df = levels_df.selectExpr(
        "database_name",
        "concat('o', level) AS table_name",
        "if(level = 0, 'T', 'V') AS table_kind",
        "array(named_struct('databasename', database_name, 'tablename', 'o' || nullif(level - 1, -1))) AS depends_on",
    )
    return stage(catalog_df).rows


@pytest.fixture
def shuffled_bag(monkeypatch):
    """Return a `bag` wrapper and patch `stage` to assert that no final or intermediate plan uses a broadcast."""

    def assert_no_broadcast(df):
        assert "Broadcast" not in physical_plan(df)
        return df

    for module in (dependencies, graphs):
        monkeypatch.setattr(
            module,
            "stage",
            lambda df, **metrics: stage(assert_no_broadcast(df), **metrics),
        )
    return lambda df: bag(assert_no_broadcast(df))


def test_cutover_groups_avoid_broadcast_on_large_catalog(objects, shuffled_bag):
    groups_df = dependencies.find_cutover_groups(objects)
    result = groups_df.select(
        F.col("group_database") == F.col("database_name"), "group_table", "group_size"
    )
    assert shuffled_bag(result) == {(True, "o0", 3): 3 * DATABASE_COUNT}


def test_load_waves_avoid_broadcast_on_large_catalog(objects, shuffled_bag):
    result = dependencies.assign_load_waves(objects).select("table_name", "wave")
    assert shuffled_bag(result) == {
        (f"o{wave}", wave): DATABASE_COUNT for wave in range(3)
    }


def test_ownership_hierarchy_avoids_broadcast_on_large_catalog(spark, shuffled_bag):
    owner_expr = "if(id = 0, 'root', 'd0') AS owner_name"
    databases_df = spark.range(DATABASE_COUNT).selectExpr(
        "concat('d', id) AS database_name", owner_expr
    )
    result = dependencies.resolve_ownership_hierarchy(databases_df).select(
        "owner_name", "depth"
    )
    assert shuffled_bag(result) == {
        ("root", 1): 1,
        ("d0", 1): DATABASE_COUNT - 1,
        ("root", 2): DATABASE_COUNT - 1,
    }


def test_view_readiness_avoids_broadcast_on_large_catalog(objects, frame, shuffled_bag):
    external_df = frame("schemaname string, tablename string", ("d7_ext", "o0"))
    result = dependencies.check_view_readiness(objects, external_df).select(
        "base_tables", "absent_tables", "is_ready"
    )
    assert shuffled_bag(result) == {
        (1, 0, True): 2,
        (1, 1, False): 2 * DATABASE_COUNT - 2,
    }
