"""Catalog lists, record lists, latest records, re-nested details and the
resolution of dashboard requests to records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claustro.functions.ordering import with_position
from claustro.functions.skew import spread_join, with_parts
from claustro.session import stored

DEFAULT_YEAR = 2025
# Request sides for one record that a single task joins.
SIDES_PER_TASK = 1_000_000


def active_universities(universities: DataFrame) -> DataFrame:
    """Universities offered for selection: cat_activa true (null excluded)."""
    return universities.where(F.col("cat_activa") == F.lit(True)).select(
        "cat_id", "cat_nombre_oficial", "cat_siglas", "cat_ciudad", "cat_activa"
    )


def universities_by_acronym(universities: DataFrame) -> DataFrame:
    """Every university, inactive included, positioned by acronym (code point order), then id."""
    return with_position(universities, [F.col("cat_siglas").asc(), F.col("cat_id").asc()]).select(
        "position", "cat_id", "cat_siglas", "cat_nombre_oficial", "cat_ciudad", "cat_activa"
    )


def filtered_records(records: DataFrame, universities: DataFrame, siglas: str | None = None,
                     anio: int | None = None) -> DataFrame:
    """Records with their university, in no order.

    An empty or unset siglas means no acronym filter; anio filters whenever
    it is set, 0 included. Filters are applied before the join so they reach
    the scans.
    """
    recs = records.select("rei_id", "rei_cat_id", "rei_anio", "rei_fecha_corte")
    if anio is not None:
        recs = recs.where(F.col("rei_anio") == F.lit(anio))
    cat = universities.select("cat_id", "cat_siglas", "cat_nombre_oficial")
    if siglas:
        cat = cat.where(F.col("cat_siglas") == F.lit(siglas))
    return recs.join(cat, F.col("rei_cat_id") == F.col("cat_id"), "inner").select(
        "rei_id",
        F.col("cat_siglas").alias("universidad_siglas"),
        F.col("cat_nombre_oficial").alias("universidad_nombre"),
        F.col("rei_anio").alias("anio"),
        F.col("rei_fecha_corte").alias("fecha_corte"),
    )


def list_records(records: DataFrame, universities: DataFrame, siglas: str | None = None,
                 anio: int | None = None) -> DataFrame:
    """Records with their university, newest id first, filtered as in filtered_records."""
    found = filtered_records(records, universities, siglas, anio)
    return with_position(found, [F.col("rei_id").desc()]).select(
        "position", "rei_id", "universidad_siglas", "universidad_nombre", "anio", "fecha_corte"
    )


def latest_record(records: DataFrame, universities: DataFrame) -> DataFrame:
    """Per (acronym, year): the highest rei_id and how many records share the key."""
    return (
        records.select("rei_id", "rei_cat_id", "rei_anio")
        .join(universities.select("cat_id", "cat_siglas"), F.col("rei_cat_id") == F.col("cat_id"), "inner")
        .groupBy("cat_siglas", F.col("rei_anio").alias("anio"))
        .agg(F.max("rei_id").alias("rei_id"), F.count(F.lit(1)).alias("n_records"))
    )


def default_side_a(universities: DataFrame):
    """Scalar subquery: acronym of the active university with the lowest cat_id."""
    return active_universities(universities).agg(F.min_by("cat_siglas", "cat_id")).scalar()


def request_sides(requests: DataFrame, universities: DataFrame) -> DataFrame:
    """One row per distinct request and side it asks for: (request_id, side, siglas, anio).

    Side A is siglas_a, or the default university when null. There is a side
    B only when both A and siglas_b are set and not empty, and differ. A null
    year means 2025.
    """
    reqs = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        F.coalesce(F.col("siglas_a"), default_side_a(universities)).alias("a"),
        F.col("siglas_b").alias("b"),
        F.coalesce(F.col("anio"), F.lit(DEFAULT_YEAR)).alias("anio"),
    )
    has_b = (F.col("a") != "") & (F.col("b") != "") & (F.col("b") != F.col("a"))
    sides = F.array(
        F.struct(F.lit("A").alias("side"), F.col("a").alias("siglas")),
        F.when(has_b, F.struct(F.lit("B").alias("side"), F.col("b").alias("siglas"))),
    )
    return reqs.select(
        "request_id", "anio", F.explode(F.array_compact(sides)).alias("s")
    ).select("request_id", "s.side", "s.siglas", "anio")


def resolve_sides(requests: DataFrame, universities: DataFrame, records: DataFrame,
                  sides_per_task: int = SIDES_PER_TASK) -> DataFrame:
    """Every requested side with its record id, null when it has none.

    Where there are more sides than one task takes, they are stored and get a
    column `parts`, by which join_sides spreads the sides of a popular record.
    """
    latest = latest_record(records, universities).select(
        F.col("cat_siglas").alias("siglas"), "anio", "rei_id"
    )
    sides = request_sides(requests, universities)
    if 2 * requests.count() <= sides_per_task:
        return sides.join(latest, ["siglas", "anio"], "left")
    sides = with_parts(stored(sides, "request-sides"), ["siglas", "anio"], sides_per_task)
    return stored(spread_join(sides, latest, ["siglas", "anio"], ["request_id", "side"], "left"), "resolved-sides")


def join_sides(sides: DataFrame, per_record: DataFrame, how: str = "inner") -> DataFrame:
    """Sides from resolve_sides with rows that carry their record's rei_id."""
    if "parts" not in sides.columns:
        return sides.join(per_record, "rei_id", how)
    return spread_join(sides, per_record, ["rei_id"], ["request_id", "side"], how)


def select_pairs(requests: DataFrame, universities: DataFrame, records: DataFrame,
                 sides_per_task: int = SIDES_PER_TASK) -> DataFrame:
    """Requested sides that have a record: (request_id, side, siglas, anio, rei_id)."""
    return resolve_sides(requests, universities, records, sides_per_task).where(F.col("rei_id").isNotNull()).select(
        "request_id", "side", "siglas", "anio", "rei_id"
    )


def record_details(records: DataFrame, universities: DataFrame, units: DataFrame,
                   projects: DataFrame, rei_ids: DataFrame | None = None) -> DataFrame:
    """Each record re-nested with its university, its units (by uni_id) and its
    projects split into externos (pry_tipo exactly externo) and internos
    (every other project), each by pry_id. No children gives empty arrays.

    Children are collected per record id by a hash aggregate; sorting a
    struct array whose first field is the id orders it by id.
    """
    unit_lists = units.groupBy(F.col("uni_rei_id").alias("rei_id")).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("uni_id"),
                    F.col("uni_nombre").alias("nombre"),
                    F.col("uni_num_personal_academico").alias("num_personal_academico"),
                    F.col("uni_num_personal_apoyo").alias("num_personal_apoyo"),
                    F.col("uni_presupuesto_anual").alias("presupuesto_anual"),
                    F.col("uni_flag_es_centro").alias("es_centro"),
                )
            )
        ).alias("unidades")
    )
    is_ext = F.coalesce(F.col("pry_tipo") == F.lit("externo"), F.lit(False))
    project_lists = projects.groupBy(F.col("pry_rei_id").alias("rei_id")).agg(
        F.sort_array(
            F.collect_list(
                F.when(
                    is_ext,
                    F.struct(
                        F.col("pry_id"),
                        F.col("pry_titulo").alias("titulo"),
                        F.col("pry_monto_financiamiento").alias("monto_financiamiento"),
                        F.col("pry_estado").alias("estado"),
                    ),
                )
            )
        ).alias("externos"),
        F.sort_array(
            F.collect_list(
                F.when(
                    ~is_ext,
                    F.struct(
                        F.col("pry_id"),
                        F.col("pry_tipo").alias("tipo"),
                        F.col("pry_titulo").alias("titulo"),
                        F.col("pry_monto_financiamiento").alias("monto_financiamiento"),
                        F.col("pry_estado").alias("estado"),
                    ),
                )
            )
        ).alias("internos"),
    )
    recs = records.select("rei_id", "rei_cat_id", "rei_anio")
    if rei_ids is not None:
        recs = recs.join(rei_ids.select("rei_id").distinct(), "rei_id", "left_semi")
    empty_units = F.array().cast(unit_lists.schema["unidades"].dataType)
    empty_ext = F.array().cast(project_lists.schema["externos"].dataType)
    empty_int = F.array().cast(project_lists.schema["internos"].dataType)
    out = (
        recs.join(universities.select("cat_id", "cat_siglas", "cat_nombre_oficial"),
                  F.col("rei_cat_id") == F.col("cat_id"), "inner")
        .join(unit_lists, "rei_id", "left")
        .join(project_lists, "rei_id", "left")
        .select(
            "rei_id",
            "cat_siglas",
            "cat_nombre_oficial",
            F.col("rei_anio").alias("anio"),
            F.coalesce("unidades", empty_units).alias("unidades"),
            F.coalesce("externos", empty_ext).alias("externos"),
            F.coalesce("internos", empty_int).alias("internos"),
        )
    )
    return out.withColumn(
        "n_children",
        (F.size("unidades") + F.size("externos") + F.size("internos")).cast("bigint"),
    )
