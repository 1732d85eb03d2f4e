"""Dashboard reports spread the requests for a popular record over tasks, with the same result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claustro.functions.skew import spread_join, with_parts
from claustro.operators import reports, retrieve, sql
from claustro.sources.tables import read_input, read_stored
from tests.compare import assert_same, duck
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def spread(request, spark):
    """A folder, its tables and its request sides, cut so finely that many keys need several parts."""
    folder = os.path.join(data_root(), request.param)
    t = read_stored(spark, folder)
    asked = read_input(spark, folder, "dashboard_requests")
    sides = retrieve.resolve_sides(asked, t["universities"], t["annual_records"], sides_per_task=5)
    assert sides.where("parts > 1 AND rei_id IS NOT NULL").count()
    return folder, t, asked, sides


def test_a_key_with_a_third_of_the_rows_is_spread_over_tasks(spark):
    """With broadcasts off, no task joins much more than its share; rows without a key are kept and spread."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
        left = with_parts(spark.range(30_000).select("id", key.alias("key")), ["key"], 200)
        right = spark.range(30_000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
        joined = spread_join(left, right, ["key"], ["id"], "left").withColumn("task", F.spark_partition_id())
        tasks = joined.groupBy("task").count().collect()
        assert sum(r["count"] for r in tasks) == 30_000
        assert max(r["count"] for r in tasks) < 2 * 30_000 / 8
        assert not joined.where("NOT value <=> key * 2").count()
        assert joined.where("key = 0").select("task").distinct().count() > 4
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
