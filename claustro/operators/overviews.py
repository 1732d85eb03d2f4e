"""Overviews across records: funding sources, cities and the country,
knowledge fields, and each university's development over the years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claustro.functions.expr import dashboard_round, percent_of, unicode_trim
from claustro.operators import retrieve, summary


def funding_source_totals(records: DataFrame, projects: DataFrame) -> DataFrame:
    """Projects and their funding per source and year; sources compare as stored, null is one of them.

    Amounts are first added up per source and record, so a source with very
    many projects is not shuffled project by project.
    """
    per_record = projects.groupBy("pry_fuente_financiamiento", F.col("pry_rei_id").alias("rei_id")).agg(
        F.count("*").alias("n"), F.sum(F.coalesce("pry_monto_financiamiento", F.lit(0).cast("decimal(15,2)"))).alias("monto"))
    return (per_record.join(records.select("rei_id", "rei_anio"), "rei_id")
            .groupBy("pry_fuente_financiamiento", "rei_anio")
            .agg(F.sum("n").alias("n_proyectos"), F.sum("monto").cast("decimal(25,2)").alias("monto_total")))


def _latest_kpis(records: DataFrame, universities: DataFrame, units: DataFrame | None, projects: DataFrame) -> DataFrame:
    """Acronym, year and headline figures of the records that the dashboard shows."""
    latest = retrieve.latest_record(records, universities).select("cat_siglas", "anio", "rei_id")
    return latest.join(summary.record_kpis(records, units, projects), "rei_id")


def national_totals(records: DataFrame, universities: DataFrame, units: DataFrame, projects: DataFrame) -> DataFrame:
    """Totals per year and city, and per year for the whole country (cat_ciudad null).

    Only the latest record of a university-year counts. The share of PhDs is
    that of the summed staff, not a mean of shares.
    """
    place = records.select("rei_id", "rei_anio", F.col("rei_cat_id").alias("cat_id")).join(
        universities.select("cat_id", "cat_ciudad"), "cat_id")
    figures = (_latest_kpis(records, universities, None, projects).join(place, "rei_id")
               .join(summary.unit_type_counts(records, units), "rei_id"))

    def total(name: str) -> Column:
        return F.sum(F.col(name).cast("bigint")).alias(name)

    sums = figures.groupingSets([["rei_anio", "cat_ciudad"], ["rei_anio"]], "rei_anio", "cat_ciudad").agg(
        F.count("*").alias("n_universidades"), total("estudiantes"), total("academico"), total("phd"),
        F.sum("presupuesto_total").cast("decimal(26,2)").alias("presupuesto_total"), total("n_centros"), total("n_institutos"),
        F.sum(F.col("n_externos") + F.col("n_internos")).alias("n_proyectos"))
    return sums.select("rei_anio", "cat_ciudad", "n_universidades", "estudiantes", "academico", "phd",
                       dashboard_round(percent_of(F.col("phd"), F.col("academico"))).alias("phd_share"),
                       "presupuesto_total", "n_centros", "n_institutos", "n_proyectos")


def yearly_trends(records: DataFrame, universities: DataFrame, projects: DataFrame) -> DataFrame:
    """How each university's figures moved since its previous report; null in its first year.

    The budget change in percent is null where the previous budget is 0 or less.
    """
    by_year = Window.partitionBy("cat_siglas").orderBy("anio")
    now = {"estudiantes": F.col("estudiantes").cast("bigint"), "academico": F.col("academico").cast("bigint"),
           "phd": F.col("phd").cast("bigint"), "presupuesto": F.col("presupuesto_total"),
           "proyectos": F.col("n_externos") + F.col("n_internos")}
    figures = _latest_kpis(records, universities, None, projects).select("cat_siglas", "anio", "rei_id", *[c.alias(n) for n, c in now.items()])
    both = figures.select("*", F.lag("anio").over(by_year).alias("anio_previo"),
                          *[F.lag(n).over(by_year).alias(f"{n}_previo") for n in now])
    before = F.col("presupuesto_previo").cast("double")
    return (both.select("*", *[(F.col(n) - F.col(f"{n}_previo")).alias(f"cambio_{n}") for n in now])
            .select("cat_siglas", "anio", "rei_id", "anio_previo", *[f"cambio_{n}" for n in now],
                    F.when(before > 0, F.col("cambio_presupuesto").cast("double") / before * 100).alias("pct_presupuesto")))


def field_names(text: str) -> Column:
    """The knowledge fields that a text column names, each once, trimmed and in lower case.

    They are the elements of a JSON list of strings, else the parts between commas.
    """
    # Inside a list, with a 0 after it, the text must be one JSON value with nothing behind it.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    values = F.try_variant_get(listed, "$", "array<variant>")
    elements = F.when(F.size(values) == 2, F.try_variant_get(F.get(values, F.lit(0)), "$", "array<variant>"))
    strings = F.forall(elements, lambda x: F.schema_of_variant(x) == "STRING")
    parts = F.when(strings, F.transform(elements, lambda x: F.try_variant_get(x, "$", "string"))).otherwise(F.split(text, ","))
    return F.array_distinct(F.filter(F.transform(parts, lambda x: F.lower(unicode_trim(x))), lambda x: x != ""))


def knowledge_fields(records: DataFrame, universities: DataFrame, units: DataFrame) -> DataFrame:
    """Units, universities and budget per knowledge field and year; a unit's whole budget counts in each of its fields."""
    placed = records.select("rei_id", "rei_anio", F.col("rei_cat_id").alias("cat_id")).join(universities.select("cat_id"), "cat_id")
    named = units.select(F.col("uni_rei_id").alias("rei_id"), F.explode(field_names("uni_campos_conocimiento")).alias("campo"),
                         F.coalesce("uni_presupuesto_anual", F.lit(0).cast("decimal(15,2)")).alias("presupuesto"))
    per_university = named.join(placed, "rei_id").groupBy("campo", "rei_anio", "cat_id").agg(
        F.count("*").alias("n"), F.sum("presupuesto").alias("presupuesto"))
    return per_university.groupBy("campo", "rei_anio").agg(
        F.sum("n").alias("n_unidades"), F.count("*").alias("n_universidades"),
        F.sum("presupuesto").cast("decimal(25,2)").alias("presupuesto"))
