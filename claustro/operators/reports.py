"""Dashboard reports: shares, donut slices, bar widths, project mix, A/B
comparisons, the combined unit table, top projects and display text.

Shares follow the dashboard's arithmetic exactly: divide first in double
precision, multiply by 100, then round half up (so 23 of 40 gives 57).
Everything that is per record is plain column arithmetic on one row, with no
shuffle; per-request results reuse the record-level figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claustro.functions.expr import clamp, dashboard_round, money_text, percent_of
from claustro.operators import retrieve, summary

STAFF_LABELS = ["phd", "academico_sin_phd", "contratado_inv", "apoyo"]


def _zero(name: str, dtype: str = "int") -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast(dtype))


def phd_share(records: DataFrame) -> DataFrame:
    """Percentage of academic staff with a PhD, rounded as shown; 0 without staff."""
    return records.select(
        "rei_id",
        dashboard_round(percent_of(_zero("rei_total_personal_phd"), _zero("rei_total_personal_academico"))).alias(
            "phd_share"
        ),
    )


def _staff_values(phd: Column, academic: Column, contracted: Column, support: Column) -> list[Column]:
    phd = phd.cast("bigint")
    academic = academic.cast("bigint")
    return [
        phd,
        F.greatest(F.lit(0).cast("bigint"), academic - phd),
        contracted.cast("bigint"),
        support.cast("bigint"),
    ]


def _slices(values: list[Column], with_positions: bool) -> Column:
    """Array of the four donut slices computed from the slice values."""
    positive = [F.greatest(F.lit(0).cast("bigint"), v) for v in values]
    total = positive[0] + positive[1] + positive[2] + positive[3]
    slices = []
    running = F.lit(0).cast("bigint")
    for i, (label, value, pos) in enumerate(zip(STAFF_LABELS, values, positive)):
        fields = [
            F.lit(i + 1).alias("slice"),
            F.lit(label).alias("label"),
            value.alias("value"),
            total.alias("total"),
            dashboard_round(percent_of(value, total)).alias("share"),
        ]
        if with_positions:
            shown = value > 0
            start = (running.cast("double") / total.cast("double")) * F.lit(100.0)
            end = ((running + pos).cast("double") / total.cast("double")) * F.lit(100.0)
            fields += [
                F.when(shown, start).alias("start_pct"),
                F.when(shown, end).alias("end_pct"),
            ]
        slices.append(F.struct(*fields))
        running = running + pos
    return F.array(*slices)


def staff_distribution(records: DataFrame) -> DataFrame:
    """Four donut slices per record: PhD, academic without PhD, contracted,
    support; with the total of positive values, rounded shares and, for
    positive slices, the cumulative start and end percentages."""
    values = _staff_values(
        _zero("rei_total_personal_phd"),
        _zero("rei_total_personal_academico"),
        _zero("rei_total_personal_contratado_inv"),
        _zero("rei_total_personal_apoyo"),
    )
    return records.select("rei_id", F.inline(_slices(values, True))).select(
        "rei_id",
        F.col("slice").cast("int").alias("slice"),
        "label",
        "value",
        "total",
        "share",
        "start_pct",
        "end_pct",
    )


def _bar_widths(internal: Column, external: Column) -> tuple[Column, Column]:
    i = internal.cast("double")
    e = external.cast("double")
    m = F.greatest(F.lit(1.0), i, e)
    return clamp((i / m) * F.lit(100.0), 0.0, 100.0), clamp((e / m) * F.lit(100.0), 0.0, 100.0)


def budget_comparison(records: DataFrame) -> DataFrame:
    """Internal and external budgets as bar widths relative to the larger one."""
    pi, pe = _bar_widths(_zero("rei_presupuesto_interno", "decimal(15,2)"),
                         _zero("rei_presupuesto_externo", "decimal(15,2)"))
    return records.select("rei_id", pi.alias("pct_interno"), pe.alias("pct_externo"))


def _mix(n_ext: Column, n_int: Column) -> tuple[Column, Column]:
    t = F.greatest(F.lit(1.0), (n_ext + n_int).cast("double"))
    return (
        clamp((n_ext.cast("double") / t) * F.lit(100.0), 0.0, 100.0),
        clamp((n_int.cast("double") / t) * F.lit(100.0), 0.0, 100.0),
    )


def project_mix(records: DataFrame, projects: DataFrame) -> DataFrame:
    """External (exactly externo) and all other projects as percentages of their sum."""
    counts = summary._with_children(records.select("rei_id"), None, projects).select(
        "rei_id",
        summary._zero("n_externos").alias("n_externos"),
        (summary._zero("n_proyectos") - summary._zero("n_externos")).alias("n_internos"),
    )
    pe, pi = _mix(F.col("n_externos"), F.col("n_internos"))
    return counts.select("rei_id", "n_externos", "n_internos", pe.alias("pct_externos"), pi.alias("pct_internos"))


# ---------------------------------------------------------------- per request

def _sides(requests, universities, records, sides):
    """Resolved request sides: given ones (shared by several reports) or computed."""
    return sides if sides is not None else retrieve.resolve_sides(requests, universities, records)


def _pairs(requests, universities, records, sides):
    """Request sides that have a record."""
    return _sides(requests, universities, records, sides).where(F.col("rei_id").isNotNull())


def _requested(sides: DataFrame) -> DataFrame:
    """Distinct record ids that some request shows."""
    return sides.where(F.col("rei_id").isNotNull()).select("rei_id").distinct()


def _only(df: DataFrame | None, key: str, ids: DataFrame) -> DataFrame | None:
    """Rows of df whose `key` is a requested record id (a semi join), so
    per-record work covers only records some request shows."""
    if df is None:
        return None
    return df.join(ids.withColumnRenamed("rei_id", key), key, "left_semi")


def _side_kpis(requests, universities, records, units, projects, sides=None) -> DataFrame:
    """Every requested side (with or without a record) and its record's KPIs."""
    sides = _sides(requests, universities, records, sides)
    ids = _requested(sides)
    kpis = summary.record_kpis(_only(records, "rei_id", ids), _only(units, "uni_rei_id", ids),
                               _only(projects, "pry_rei_id", ids))
    return retrieve.join_sides(sides, kpis, "left")


def compare_universities(requests, universities, records, units, projects, sides=None) -> DataFrame:
    """Headline figures of sides A and B side by side, one row per request.

    A side without a record, or an absent B, shows zeros; no_data is set when
    neither side has a record. The two sides are folded into one row by a
    single aggregation on request_id.
    """
    sides = _side_kpis(requests, universities, records, units, projects, sides)
    metrics = {
        "estudiantes": ("estudiantes", "bigint"),
        "academico": ("academico", "bigint"),
        "phd": ("phd", "bigint"),
        "presupuesto_total": ("presupuesto_total", "decimal(16,2)"),
        "n_unidades": ("n_unidades", "bigint"),
        "n_externos": ("n_externos", "bigint"),
        "n_internos": ("n_internos", "bigint"),
    }
    aggs = [
        F.max("anio").alias("anio"),
        F.max(F.when(F.col("side") == "A", F.col("siglas"))).alias("siglas_a"),
        F.max(F.when(F.col("side") == "B", F.col("siglas"))).alias("siglas_b"),
        F.count(F.col("rei_id")).alias("_with_record"),
    ]
    for name, (src, dtype) in metrics.items():
        for side in ("A", "B"):
            aggs.append(
                F.coalesce(
                    F.max(F.when(F.col("side") == side, F.col(src).cast(dtype))), F.lit(0).cast(dtype)
                ).alias(f"{name}_{side.lower()}")
            )
    out = sides.groupBy("request_id").agg(*aggs)
    cols = ["request_id", F.col("anio").cast("int").alias("anio"), "siglas_a", "siglas_b",
            (F.col("_with_record") == 0).alias("no_data")]
    for name in metrics:
        cols += [f"{name}_a", f"{name}_b"]
    return out.select(*cols)


def combined_units(requests, universities, records, units, sides=None) -> DataFrame:
    """Units of side A, then of side B, per request, labelled with the side's acronym.

    position is numbered within one request, whose rows are the units of at
    most two records, so the window's groups stay record-sized.
    """
    pairs = _pairs(requests, universities, records, sides)
    joined = retrieve.join_sides(pairs, units.withColumnRenamed("uni_rei_id", "rei_id"))
    w = Window.partitionBy("request_id").orderBy(F.col("side"), F.col("uni_id"))
    return joined.select(
        "request_id",
        F.row_number().over(w).cast("bigint").alias("position"),
        "side",
        F.col("siglas").alias("label"),
        "uni_id",
        "uni_nombre",
        "uni_campos_conocimiento",
        "uni_area_cobertura",
        "uni_num_personal_academico",
        "uni_num_personal_apoyo",
        "uni_presupuesto_anual",
    )


def sort_units(units: DataFrame, key: str = "uni_nombre", direction: str = "asc") -> DataFrame:
    """Units ordered as the unit table sorts them, with a 1-based position.

    Text keys compare lower-cased with null as ""; numeric keys compare as
    numbers with null as 0; equal keys fall back to uni_id ascending. Returns
    position, uni_id and the sort column as stored.
    """
    from claustro.functions.ordering import with_position

    text_keys = {"uni_nombre", "uni_campos_conocimiento", "uni_area_cobertura"}
    number_keys = {"uni_num_personal_academico", "uni_num_personal_apoyo", "uni_presupuesto_anual"}
    if key in text_keys:
        sort_key = F.lower(F.coalesce(F.col(key), F.lit("")))
    elif key in number_keys:
        sort_key = F.coalesce(F.col(key).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    else:
        raise ValueError(f"unknown sort key {key!r}")
    keyed = units.select("uni_id", key, sort_key.alias("_key"))
    order = F.col("_key").desc() if direction.lower().startswith("desc") else F.col("_key").asc()
    return with_position(keyed, [order, F.col("uni_id").asc()]).select("position", "uni_id", key)


def unit_table(requests, universities, records, units, query: str | None = None,
               key: str = "uni_presupuesto_anual", direction: str = "desc") -> DataFrame:
    """The dashboard's unit table: per request, the units of both sides that
    contain the search text, ordered by a numeric column.

    The text is looked for as search_units does: in the label, name, fields
    and coverage, trimmed and without regard to case; a blank one keeps every
    unit. Null sorts as 0; ties put side A first, then the lower uni_id. A
    request's window holds the units of at most two records.
    """
    from claustro.operators.search import normalise_query

    text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in
                                      ("label", "uni_nombre", "uni_campos_conocimiento", "uni_area_cobertura")]))
    wanted = normalise_query(F.lit(query).cast("string"))
    value = F.coalesce(F.col(key), F.lit(0))
    order = value.desc() if direction.lower().startswith("desc") else value.asc()
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy(order, "side", "uni_id"))
    return (combined_units(requests, universities, records, units)
            .where(wanted.isNull() | F.contains(text, wanted))
            .select("request_id", rank.cast("bigint").alias("position"), "side", "label", "uni_id", "uni_nombre", key))


# Order of the top-project list: amount, then side A first, external first, id.
def _top_order(with_side: bool) -> list[Column]:
    order = [F.col("amount").desc()]
    if with_side:
        order.append(F.col("side").asc())
    order += [F.col("_not_ext").asc(), F.col("pry_id").asc()]
    return order


def _top_candidates(projects: DataFrame, k: int) -> DataFrame:
    """The k best-funded projects of each record.

    The top k of a request's two records together is always drawn from each
    record's own top k, so this cut happens per record before any request
    is joined; Spark applies the per-group limit before the shuffle.
    """
    cand = projects.select(
        F.col("pry_rei_id").alias("rei_id"),
        "pry_id",
        "pry_tipo",
        "pry_titulo",
        "pry_estado",
        F.coalesce(F.col("pry_monto_financiamiento"), F.lit(0).cast("decimal(15,2)")).alias("amount"),
        (~F.coalesce(F.col("pry_tipo") == F.lit("externo"), F.lit(False))).alias("_not_ext"),
    )
    w = Window.partitionBy("rei_id").orderBy(*_top_order(False))
    return cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def _top_projects_detail(requests, universities, records, projects, k: int = 5, sides=None) -> DataFrame:
    pairs = _pairs(requests, universities, records, sides)
    candidates = _top_candidates(_only(projects, "pry_rei_id", _requested(pairs)), k)
    joined = retrieve.join_sides(pairs, candidates)
    w = Window.partitionBy("request_id").orderBy(*_top_order(True))
    return (
        joined.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "request_id",
            F.col("rank").cast("int").alias("rank"),
            "side",
            F.col("siglas").alias("label"),
            "rei_id",
            "pry_id",
            "pry_tipo",
            "amount",
            "pry_titulo",
            "pry_estado",
            *(["parts"] if "parts" in joined.columns else []),
        )
    )


def top_projects(requests, universities, records, projects, k: int = 5, sides=None) -> DataFrame:
    """Per request, the k best-funded projects over both sides and both types."""
    return _top_projects_detail(requests, universities, records, projects, k, sides).select(
        "request_id", "rank", "side", "label", "pry_id", "pry_tipo", "amount"
    )


def format_report(requests, universities, records, projects, k: int = 5, sides=None) -> DataFrame:
    """The top-project list as display text: es-EC money, 'ACRONYM — name'
    labels, upper-cased type, '(sin título)' and '—' placeholders."""
    top = _top_projects_detail(requests, universities, records, projects, k, sides)
    names = records.select("rei_id", "rei_cat_id").join(
        universities.select("cat_id", "cat_nombre_oficial"), F.col("rei_cat_id") == F.col("cat_id"), "inner"
    )
    joined = retrieve.join_sides(top, names, "left")
    return joined.select(
        "request_id",
        "rank",
        F.concat_ws(" — ", F.col("label"), F.col("cat_nombre_oficial")).alias("label_display"),
        F.upper(F.col("pry_tipo")).alias("tipo_display"),
        F.coalesce(F.nullif(F.col("pry_titulo"), F.lit("")), F.lit("(sin título)")).alias("titulo_display"),
        F.coalesce(F.nullif(F.col("pry_estado"), F.lit("")), F.lit("—")).alias("estado_display"),
        money_text(F.col("amount")).alias("monto_display"),
    )


def compare_staff_distribution(requests, universities, records, sides=None) -> DataFrame:
    """Donut slices of side A and, when asked for, side B; zeros without a record."""
    sides = _sides(requests, universities, records, sides)
    staff = records.select(
        "rei_id",
        "rei_total_personal_phd",
        "rei_total_personal_academico",
        "rei_total_personal_contratado_inv",
        "rei_total_personal_apoyo",
    )
    joined = retrieve.join_sides(sides, staff, "left")
    values = _staff_values(
        _zero("rei_total_personal_phd"),
        _zero("rei_total_personal_academico"),
        _zero("rei_total_personal_contratado_inv"),
        _zero("rei_total_personal_apoyo"),
    )
    return joined.select("request_id", "side", F.inline(_slices(values, False))).select(
        "request_id", "side", F.col("slice").cast("int").alias("slice"), "label", "value", "total", "share"
    )


def compare_shares(requests, universities, records, projects, sides=None) -> DataFrame:
    """Per request and side: PhD share, budget bar widths and project mix."""
    sides = _side_kpis(requests, universities, records, None, projects, sides)
    pi, pe = _bar_widths(_zero("presupuesto_interno", "decimal(15,2)"), _zero("presupuesto_externo", "decimal(15,2)"))
    mx_e, mx_i = _mix(_zero("n_externos", "bigint"), _zero("n_internos", "bigint"))
    return sides.select(
        "request_id",
        "side",
        dashboard_round(percent_of(_zero("phd"), _zero("academico"))).alias("phd_share"),
        pi.alias("pct_interno"),
        pe.alias("pct_externo"),
        mx_e.alias("pct_externos"),
        mx_i.alias("pct_internos"),
    )


def summary_lookup(requests, universities, records, units, projects, sides=None) -> DataFrame:
    """The university_summary row of each requested side that has a record."""
    pairs = _pairs(requests, universities, records, sides)
    ids = _requested(pairs)
    summ = summary.university_summary(_only(records, "rei_id", ids), universities,
                                      _only(units, "uni_rei_id", ids), _only(projects, "pry_rei_id", ids))
    return retrieve.join_sides(pairs, summ).select(
        "request_id",
        "side",
        "rei_id",
        "rei_presupuesto_total_inv",
        "rei_total_centros",
        "rei_total_institutos",
        "rei_num_proyectos_externos",
        "rei_num_proyectos_internos",
        "rei_total_participantes_externos",
        "rei_total_participantes_internos",
    )
