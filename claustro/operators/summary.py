"""Per-record aggregates: unit and project counts, participants, KPIs, summary.

Child tables are aggregated by record id *before* they meet the records, so
each child is counted once and the shuffle carries one partial aggregate per
record and task instead of every child row. Both child aggregates come out
hash-partitioned on the record id, so the two joins that follow share one
partitioning; the catalog join is left to the planner, which broadcasts the
catalog only while its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def unit_aggregates(units: DataFrame) -> DataFrame:
    """One row per uni_rei_id: unit counts and staff sums (null as 0)."""
    flag = F.col("uni_flag_es_centro")
    return units.groupBy(F.col("uni_rei_id").alias("rei_id")).agg(
        F.count(F.lit(1)).alias("n_unidades"),
        _count_if(flag).alias("n_centros"),
        _count_if(~flag).alias("n_institutos"),
        F.sum(F.coalesce(F.col("uni_num_personal_academico"), F.lit(0)).cast("bigint")).alias("sum_academico"),
        F.sum(F.coalesce(F.col("uni_num_personal_apoyo"), F.lit(0)).cast("bigint")).alias("sum_apoyo"),
    )


def _participants(tipo: str) -> Column:
    total = (
        F.col("pry_num_participantes_internos").cast("bigint")
        + F.col("pry_num_participantes_ext_nac").cast("bigint")
        + F.col("pry_num_participantes_ext_int").cast("bigint")
    )
    # A project of another type adds 0; a project of this type with a null
    # count adds null, which sum() skips.
    return F.sum(F.when(F.col("pry_tipo") == tipo, total).otherwise(F.lit(0).cast("bigint")))


def project_aggregates(projects: DataFrame) -> DataFrame:
    """One row per pry_rei_id: project counts by exact type and participants."""
    tipo = F.col("pry_tipo")
    return projects.groupBy(F.col("pry_rei_id").alias("rei_id")).agg(
        F.count(F.lit(1)).alias("n_proyectos"),
        _count_if(tipo == "externo").alias("n_externos"),
        _count_if(tipo == "interno").alias("n_internos_exact"),
        _participants("externo").alias("participantes_externos"),
        _participants("interno").alias("participantes_internos"),
    )


def _with_children(records: DataFrame, units: DataFrame | None, projects: DataFrame | None) -> DataFrame:
    out = records
    if units is not None:
        out = out.join(unit_aggregates(units), "rei_id", "left")
    if projects is not None:
        out = out.join(
            project_aggregates(projects).withColumn("_has_projects", F.lit(True)), "rei_id", "left"
        )
    return out


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast("bigint"))


def _participant_total(name: str) -> Column:
    # No projects: 0. Projects whose sums are all null: null, kept.
    return F.when(F.col("_has_projects").isNull(), F.lit(0).cast("bigint")).otherwise(F.col(name))


def unit_type_counts(records: DataFrame, units: DataFrame) -> DataFrame:
    """Centres and institutes per annual record; 0 and 0 without units."""
    return _with_children(records.select("rei_id"), units, None).select(
        "rei_id", _zero("n_centros").alias("n_centros"), _zero("n_institutos").alias("n_institutos")
    )


def project_type_counts(records: DataFrame, projects: DataFrame) -> DataFrame:
    """Projects typed exactly externo and interno per annual record."""
    return _with_children(records.select("rei_id"), None, projects).select(
        "rei_id",
        _zero("n_externos").alias("n_externos"),
        _zero("n_internos_exact").alias("n_internos"),
    )


def participant_totals(records: DataFrame, projects: DataFrame) -> DataFrame:
    """Internal + national + international participants per record and project type."""
    return _with_children(records.select("rei_id"), None, projects).select(
        "rei_id",
        _participant_total("participantes_externos").alias("participantes_externos"),
        _participant_total("participantes_internos").alias("participantes_internos"),
    )


SUMMARY_COLUMNS = [
    "rei_id",
    "cat_nombre_oficial",
    "cat_siglas",
    "cat_ciudad",
    "rei_anio",
    "rei_total_estudiantes",
    "rei_total_personal_academico",
    "rei_total_personal_phd",
    "rei_pct_presupuesto_inv",
    "rei_presupuesto_total_inv",
    "rei_total_centros",
    "rei_total_institutos",
    "rei_num_proyectos_externos",
    "rei_num_proyectos_internos",
    "rei_total_participantes_externos",
    "rei_total_participantes_internos",
]


def _summary(records, universities, units, projects, fanout: bool, siglas=None, anio=None) -> DataFrame:
    catalog = universities.select("cat_id", "cat_nombre_oficial", "cat_siglas", "cat_ciudad")
    if siglas:
        catalog = catalog.where(F.col("cat_siglas") == siglas)
    recs = records
    if anio is not None:
        recs = recs.where(F.col("rei_anio") == anio)
    joined = _with_children(recs, units, projects).join(
        catalog, F.col("rei_cat_id") == F.col("cat_id"), "inner"
    )
    factor = F.greatest(F.lit(1).cast("bigint"), _zero("n_unidades")) if fanout else F.lit(1).cast("bigint")
    return joined.select(
        "rei_id",
        "cat_nombre_oficial",
        "cat_siglas",
        "cat_ciudad",
        "rei_anio",
        "rei_total_estudiantes",
        "rei_total_personal_academico",
        "rei_total_personal_phd",
        "rei_pct_presupuesto_inv",
        (F.col("rei_presupuesto_externo") + F.col("rei_presupuesto_interno")).alias("rei_presupuesto_total_inv"),
        _zero("n_centros").alias("rei_total_centros"),
        _zero("n_institutos").alias("rei_total_institutos"),
        _zero("n_externos").alias("rei_num_proyectos_externos"),
        _zero("n_internos_exact").alias("rei_num_proyectos_internos"),
        (_participant_total("participantes_externos") * factor).alias("rei_total_participantes_externos"),
        (_participant_total("participantes_internos") * factor).alias("rei_total_participantes_internos"),
    )


def university_summary(records, universities, units, projects, siglas=None, anio=None) -> DataFrame:
    """Per annual record with a catalog university: headline figures, total
    budget, centres, institutes, projects by type and participants by project
    type, each project counted once. siglas and anio optionally filter."""
    return _summary(records, universities, units, projects, False, siglas, anio)


def university_summary_fanout(records, universities, units, projects) -> DataFrame:
    """The summary as the reporting database's summary view computes it: the view joins
    units and projects to the record before grouping, so each participant sum
    comes out multiplied by max(1, number of units). Counts are unaffected."""
    return _summary(records, universities, units, projects, True)


def record_kpis(records: DataFrame, units: DataFrame | None, projects: DataFrame) -> DataFrame:
    """Dashboard headline figures per record: nulls as 0, negatives kept.

    With units=None the unit count is left out (reported as 0), which saves
    the unit aggregation for callers that do not show it.
    """
    def z(name, dtype="int"):
        return F.coalesce(F.col(name), F.lit(0).cast(dtype))

    ext = z("rei_presupuesto_externo", "decimal(15,2)")
    inn = z("rei_presupuesto_interno", "decimal(15,2)")
    return _with_children(records, units, projects).select(
        "rei_id",
        z("rei_total_estudiantes").alias("estudiantes"),
        z("rei_total_personal_academico").alias("academico"),
        z("rei_total_personal_phd").alias("phd"),
        z("rei_total_personal_contratado_inv").alias("contratado_inv"),
        z("rei_total_personal_apoyo").alias("apoyo"),
        ext.alias("presupuesto_externo"),
        inn.alias("presupuesto_interno"),
        (ext + inn).alias("presupuesto_total"),
        (_zero("n_unidades") if units is not None else F.lit(0).cast("bigint")).alias("n_unidades"),
        _zero("n_externos").alias("n_externos"),
        (_zero("n_proyectos") - _zero("n_externos")).alias("n_internos"),
    )
