"""Corrected reports: a later valid submission replaces the stored report of its university and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claustro.functions.ordering import with_totals_before
from claustro.operators import ingest
from claustro.operators.maintain import CHANGEABLE
from claustro.session import stored


def replace_reports(docs: DataFrame, classified: DataFrame, tables: dict[str, DataFrame],
                    now: Column) -> tuple[dict[str, DataFrame], DataFrame]:
    """(updated record, unit and project tables, one row per replaced record).

    docs are stored documents and classified their facts (see ingest.classify).
    For each university-year that is stored, the otherwise valid document with
    the highest sequence number replaces the record with the highest id: its
    date and measures, all its units and all its projects. The record keeps its
    id and creation time; children get new ids. Everything else stays.
    """
    records = tables["annual_records"]
    newest = classified.where("otherwise_valid").groupBy("cat_id", "anio_key").agg(F.max("seq").alias("seq"))
    held = records.groupBy(F.col("rei_cat_id").alias("cat_id"), F.col("rei_anio").alias("anio_key")).agg(F.max("rei_id").alias("rei_id"))
    chosen = classified.join(newest.join(held, ["cat_id", "anio_key"]).select("seq", "rei_id"), "seq")
    before = with_totals_before(chosen.select("seq", "cat_id", "anio_key", "rei_id", "n_units", "n_projects"), [F.col("seq")],
                                {"_children": F.col("n_units") + F.col("n_projects")})
    chosen = stored(before.select("*", F.lit("created").alias("status"),
                                  (ingest.last_ids(tables).select("child_id").scalar() + F.col("_children")).alias("child_base")),
                    "replacements")
    new_records, units, projects = (df.drop("rei_anio") if "rei_created_at" not in df.columns else df
                                    for df in ingest.stored_rows(docs, chosen, now))
    new_records = stored(new_records, "replaced-records")
    replaced = chosen.select("rei_id")
    created = records.select("rei_id", "rei_created_at")
    updated = {"annual_records": records.join(replaced, "rei_id", "left_anti").unionByName(
        new_records.drop("rei_created_at").join(created, "rei_id"))}
    report = chosen.select("rei_id", F.col("seq").alias("submission_seq"), F.col("n_units").cast("bigint").alias("unidades_despues"),
                           F.col("n_projects").cast("bigint").alias("proyectos_despues"))
    for name, parent, new, count in (("research_units", "uni_rei_id", units, "unidades_antes"),
                                     ("research_projects", "pry_rei_id", projects, "proyectos_antes")):
        old = tables[name]
        updated[name] = old.join(replaced, old[parent] == replaced["rei_id"], "left_anti").unionByName(new)
        counts = old.groupBy(F.col(parent).alias("rei_id")).agg(F.count("*").alias(count))
        report = report.join(counts, "rei_id", "left").withColumn(count, F.coalesce(count, F.lit(0)).cast("bigint"))
    old, new = records.alias("old"), new_records.alias("new")
    differs = [(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))).cast("int") for name in CHANGEABLE]
    changes = old.join(new, F.col("old.rei_id") == F.col("new.rei_id")).select("new.rei_id", sum(differs[1:], differs[0]).alias("n_cambios"))
    return updated, report.join(changes, "rei_id").select("rei_id", "submission_seq", "n_cambios", "unidades_antes", "unidades_despues",
                                                          "proyectos_antes", "proyectos_despues")
