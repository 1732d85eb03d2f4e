"""Physical plans of the reporting jobs stay on the JVM and never pair rows wholesale."""

from __future__ import annotations

import os

import pytest

from claustro.operators import documents, retrieve
from claustro.plans import reporting
from claustro.sources.tables import read_stored
from tests.conftest import data_root

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]

JOBS = [name for name in dir(reporting) if name.endswith("_job")]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cross_product_or_python(spark, name):
    folder = os.path.join(data_root(), "sf0.01")
    df = getattr(reporting, name)(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_summary_prunes_columns(spark):
    folder = os.path.join(data_root(), "sf0.01")
    plan = reporting.university_summary_job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "pry_titulo" not in plan and "uni_nombre" not in plan


def test_positions_do_not_depend_on_partitioning(spark):
    from pyspark.sql import functions as F

    from claustro.functions.ordering import with_position

    folder = os.path.join(data_root(), "odd")
    units = spark.read.parquet(os.path.join(folder, "research_units.parquet")).select("uni_id", "uni_nombre")
    order = [F.lower(F.coalesce("uni_nombre", F.lit(""))).asc(), F.col("uni_id").asc()]
    results = []
    for n in (1, 3, 11):
        rows = with_position(units.repartition(n), order, partitions=n).select("position", "uni_id").collect()
        results.append(sorted((r["position"], r["uni_id"]) for r in rows))
    assert results[0] == results[1] == results[2]
    assert [p for p, _ in results[0]] == list(range(1, len(results[0]) + 1))


def test_list_records_filters_reach_the_scan(spark):
    folder = os.path.join(data_root(), "sf0.01")
    tables = read_stored(spark, folder)
    df = retrieve.filtered_records(tables["annual_records"], tables["universities"], siglas="UABC", anio=2025)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(rei_anio,2025)" in plan
    assert "EqualTo(cat_siglas,UABC)" in plan


def test_positions_are_gapless_with_all_columns(spark):
    """Wide rows over many partitions, where a range exchange that ran twice would draw other boundaries."""
    from pyspark.sql import functions as F

    from claustro.functions.ordering import with_position

    rows = spark.range(60_000).select("id", F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 40).alias("filler"))
    placed = with_position(rows, [F.col("key"), F.col("id")], partitions=16)
    found = placed.agg(F.count("filler"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (60_000, 60_000, 1, 60_000)


def test_each_date_of_a_submission_is_read_once(spark):
    """A document holds many leaves, so what is evaluated twice for each costs as much as reading the payload."""
    raw = spark.createDataFrame([(1, "{}")], "submission_seq bigint, payload string")
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "100000")
    try:
        docs = documents.parse_submission_documents(raw, materialize=False)
        plan = docs._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)
    # The cut-off date, and the start and end of the projects in both lists.
    assert plan.lower().count("gettimestamp(") == 5
