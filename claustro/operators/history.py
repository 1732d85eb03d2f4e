"""Reports over time: versions of records, a register of units, running funding, figures out of line.

Everything is grouped by record or university before it is compared, and no
window holds more than one record's changes or one university's years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claustro import schemas
from claustro.functions.expr import is_blank, unicode_trim
from claustro.operators.maintain import CHANGEABLE, classify_changes
from claustro.operators.retrieve import latest_record

MEASURES = ["rei_" + name for name in schemas.RECORD_MEASURES]


def record_versions(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each record with the time during which it held.

    Version 1 is the record as stored, with valid_from null. Each moment at
    which changes apply starts a further version: columns changed then take
    their new value (of several changes to one column, that with the highest
    change_id), the others keep that of the version before. valid_to is the
    next version's valid_from, null in the last. Ignored changes are those of
    apply_record_changes.
    """
    valid = classify_changes(records, changes).where("reason IS NULL")
    moments = valid.groupBy("rei_id", F.col("changed_at").alias("valid_from")).agg(*(
        F.max_by(F.struct(F.col("typed")[name].alias("value")), F.when(F.col("column_name") == name, F.col("change_id"))).alias(name)
        for name in CHANGEABLE))
    first = records.select("rei_id", F.lit(None).cast(moments.schema["valid_from"].dataType).alias("valid_from"),
                           *(F.struct(F.col(name).alias("value")).alias(name) for name in CHANGEABLE))
    in_time = Window.partitionBy("rei_id").orderBy(F.col("valid_from").asc_nulls_first())
    # A value set to null is a struct that holds null, so only columns without a change are passed over.
    return first.unionByName(moments).select(
        "rei_id", F.row_number().over(in_time).alias("version"), "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"),
        *(F.last(name, ignorenulls=True).over(in_time)["value"].alias(name) for name in CHANGEABLE))


def unit_register(universities: DataFrame, records: DataFrame, units: DataFrame) -> DataFrame:
    """Every unit a university has reported, with its first and last year and whether it still reports it.

    Units of one acronym are the same when their names are, in lower case and
    without white space at the ends; blank names are left out. vigente compares
    the unit's last year with the acronym's last report, also one without
    units. es_centro and presupuesto are those of the last year, of the highest
    uni_id where the unit is listed twice.
    """
    latest = latest_record(records, universities).select("cat_siglas", "anio", "rei_id")
    last_report = latest.groupBy("cat_siglas").agg(F.max("anio").alias("last_report"))
    named = units.where(~is_blank(F.col("uni_nombre"))).join(latest, F.col("uni_rei_id") == F.col("rei_id"))
    newest = F.max_by(F.struct("uni_flag_es_centro", "uni_presupuesto_anual"), F.struct("anio", "uni_id")).alias("newest")
    return (named.groupBy("cat_siglas", F.lower(unicode_trim(F.col("uni_nombre"))).alias("nombre"))
            .agg(F.min("anio").alias("primer_anio"), F.max("anio").alias("ultimo_anio"),
                 F.size(F.collect_set("anio")).cast("bigint").alias("n_anios"), newest)
            .join(last_report, "cat_siglas")
            .select("cat_siglas", "nombre", "primer_anio", "ultimo_anio", "n_anios",
                    (F.col("ultimo_anio") == F.col("last_report")).alias("vigente"),
                    F.col("newest.uni_flag_es_centro").alias("es_centro"),
                    F.col("newest.uni_presupuesto_anual").alias("presupuesto")))


def funding_calendar(universities: DataFrame, records: DataFrame, projects: DataFrame) -> DataFrame:
    """Project money of each university by calendar year, from the projects of its newest record.

    An amount (null as 0) is spread evenly over the days from start to end,
    both included. Projects that lack a date, or end on or before their start,
    count with their whole amount in a row without a year.
    """
    newest = (records.join(universities.select("cat_id"), F.col("rei_cat_id") == F.col("cat_id"))
              .groupBy("cat_id").agg(F.max_by("rei_id", F.struct("rei_anio", "rei_id")).alias("rei_id")))
    start, end = F.col("pry_fecha_inicio"), F.col("pry_fecha_fin")
    runs = F.coalesce(end > start, F.lit(False))
    amount = F.coalesce(F.col("pry_monto_financiamiento").cast("double"), F.lit(0.0))
    years = F.when(runs, F.sequence(F.year(start), F.year(end))).otherwise(F.array(F.lit(None).cast("int")))
    year = F.col("anio")
    days = F.datediff(F.least(end, F.make_date(year, F.lit(12), F.lit(31))), F.greatest(start, F.make_date(year, F.lit(1), F.lit(1)))) + 1
    part = F.when(year.isNull(), amount).otherwise(amount * days / (F.datediff(end, start) + 1))
    return (projects.join(newest, F.col("pry_rei_id") == F.col("rei_id"))
            .select("cat_id", "pry_fecha_inicio", "pry_fecha_fin", "pry_monto_financiamiento", F.explode(years).alias("anio"))
            .groupBy("cat_id", "anio").agg(F.count("*").alias("n_proyectos"), F.sum(part).alias("monto")))


def suspicious_figures(universities: DataFrame, records: DataFrame, factor: int = 10) -> DataFrame:
    """Figures at least `factor` times above or below the median of the same university's other years.

    Figures that are null, 0 or negative are neither judged nor compared with.
    The median leaves out the figure itself; a figure without another gives no
    row. Figures are compared as decimals, so both bounds belong to it exactly.
    """
    latest = latest_record(records, universities).select("cat_siglas", "rei_id")
    figures = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).cast(schemas.MONEY).alias("valor")) for name in MEASURES))
    rows = latest.join(records.select("rei_id", F.explode(figures).alias("figure")).select("rei_id", "figure.*"), "rei_id")
    # A university files once a year, so a list holds a few figures.
    listed = (rows.where("valor > 0").groupBy("cat_siglas", "column_name")
              .agg(F.sort_array(F.collect_list(F.struct("valor", "rei_id"))).alias("all")))
    others = F.size("all") - 1

    def other(place):
        """The figure at a place of the sorted list that lacks the one at `pos`."""
        return F.get("all", place + (place >= F.col("pos")).cast("int"))["valor"]

    middle = [F.floor((others - 1) / 2).cast("int"), F.floor(others / 2).cast("int")]
    median = ((other(middle[0]) + other(middle[1])) * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(16,3)")
    judged = (listed.where(others > 0).select("column_name", "all", F.posexplode("all").alias("pos", "own"))
              .select("own.rei_id", "column_name", "own.valor", median.alias("mediana")))
    far = (F.col("valor") >= F.col("mediana") * factor) | (F.col("mediana") >= F.col("valor") * factor)
    return judged.where(far).withColumn("ratio", F.col("valor").cast("double") / F.col("mediana").cast("double"))
