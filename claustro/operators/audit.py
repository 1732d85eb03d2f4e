"""Integrity audits of the stored tables and staffing warnings.

Each audit is a single pass over a table (column rules), an aggregation on
the key (uniqueness) or an anti join (foreign keys); none materialises the
table on the driver. Violations are rows, so they can be written, counted or
joined like any other result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claustro import schemas

# Non-negative numeric columns of each table (the declared CHECK >= 0 rules).
NON_NEGATIVE = {
    "annual_records": ["rei_" + m for m in schemas.RECORD_MEASURES],
    "research_units": ["uni_num_personal_academico", "uni_num_personal_apoyo", "uni_presupuesto_anual"],
    "research_projects": ["pry_" + c for c in schemas.PROJECT_COUNTERS] + ["pry_monto_financiamiento"],
}

NOT_NULL = {
    "universities": ["cat_nombre_oficial", "cat_siglas", "cat_ciudad"],
    "annual_records": ["rei_cat_id", "rei_anio"],
    "research_units": ["uni_rei_id", "uni_nombre", "uni_flag_es_centro"],
    "research_projects": ["pry_rei_id", "pry_tipo"],
}

ID_COLUMN = {
    "universities": "cat_id",
    "annual_records": "rei_id",
    "research_units": "uni_id",
    "research_projects": "pry_id",
}


def _rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, failing predicate) for every column rule of a table.

    A null value passes check, enum and length, as in SQL: a predicate that
    evaluates to null is not a failure.
    """
    rules = []
    for c in NON_NEGATIVE.get(table, []):
        if c == "rei_pct_presupuesto_inv":
            rules.append((c, "check", (F.col(c) < 0) | (F.col(c) > 100)))
        else:
            rules.append((c, "check", F.col(c) < 0))
    if table == "annual_records":
        rules.append(("rei_anio", "check", ~F.col("rei_anio").between(schemas.RECORD_YEAR_MIN, schemas.RECORD_YEAR_MAX)))
    for c in NOT_NULL.get(table, []):
        rules.append((c, "not_null", F.col(c).isNull()))
    if table == "research_projects":
        rules.append(("pry_tipo", "enum", ~F.col("pry_tipo").isin(*schemas.PROJECT_TYPES)))
    for c, limit in schemas.TEXT_LIMITS.get(table, {}).items():
        rules.append((c, "length", F.length(F.col(c)) > limit))
    return rules


def breaks_column_rule(table: str) -> Column:
    """Whether a row fails any of its table's column rules."""
    return F.greatest(*(F.coalesce(failing, F.lit(False)) for _, _, failing in _rules(table)))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored row and failed column rule: (table_name, row_id, column_name, rule).

    All rules of a table are evaluated in one scan into an array of failures
    and exploded; rows without failures produce nothing.
    """
    parts = []
    for table, df in tables.items():
        rules = _rules(table)
        failures = F.array_compact(
            F.array(*[
                F.when(F.coalesce(pred, F.lit(False)),
                       F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
                for col, rule, pred in rules
            ])
        )
        parts.append(
            df.select(F.col(ID_COLUMN[table]).alias("row_id"), F.explode(failures).alias("f")).select(
                F.lit(table).alias("table_name"), "row_id", "f.column_name", "f.rule"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


UNIQUE_KEYS = {
    "universities": [["cat_id"], ["cat_nombre_oficial"], ["cat_siglas"]],
    "annual_records": [["rei_id"], ["rei_cat_id", "rei_anio"]],
    "research_units": [["uni_id"]],
    "research_projects": [["pry_id"]],
}


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row: (table_name, key_name, key_value, n_rows).

    A grouped count with map-side partial aggregation, so a hot key value
    costs one partial count per task, not a skewed partition.
    """
    parts = []
    for table, keys in UNIQUE_KEYS.items():
        df = tables[table]
        for key in keys:
            not_null = F.lit(True)
            for c in key:
                not_null = not_null & F.col(c).isNotNull()
            value = F.concat_ws(",", *[F.col(c).cast("string") for c in key])
            parts.append(
                df.where(not_null)
                .groupBy(value.alias("key_value"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
                        "key_value", "n_rows")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FOREIGN_KEYS = [
    ("annual_records", "rei_id", "rei_cat_id", "universities", "cat_id"),
    ("research_units", "uni_id", "uni_rei_id", "annual_records", "rei_id"),
    ("research_projects", "pry_id", "pry_rei_id", "annual_records", "rei_id"),
]


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Children whose non-null parent id matches no parent: (table_name, row_id, parent_id)."""
    parts = []
    for child, child_id, fk, parent, pk in FOREIGN_KEYS:
        c = tables[child].where(F.col(fk).isNotNull()).select(
            F.col(child_id).alias("row_id"), F.col(fk).alias("parent_id")
        )
        p = tables[parent].select(F.col(pk).alias("parent_id"))
        parts.append(
            c.join(p, "parent_id", "left_anti").select(F.lit(child).alias("table_name"), "row_id", "parent_id")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_counts(constraints: DataFrame, unique: DataFrame, foreign: DataFrame) -> DataFrame:
    """Violation counts per table and rule from the three detailed audits."""
    return (
        constraints.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n_violations"))
        .unionByName(unique.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_violations"))
                     .withColumn("rule", F.lit("unique")))
        .unionByName(foreign.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_violations"))
                     .withColumn("rule", F.lit("foreign_key")))
        .select("table_name", "rule", "n_violations")
    )


def staff_overallocation(records: DataFrame, units: DataFrame) -> DataFrame:
    """W01/W02 warnings where a record's units hold more academic/support
    staff than the record declares (nulls as 0; equality is fine)."""
    from claustro.operators.summary import unit_aggregates

    joined = records.select("rei_id", "rei_total_personal_academico", "rei_total_personal_apoyo").join(
        unit_aggregates(units), "rei_id", "inner"
    )
    warnings = F.array(
        F.struct(F.lit("W01").alias("rule"),
                 F.coalesce(F.col("rei_total_personal_academico"), F.lit(0)).cast("bigint").alias("declared"),
                 F.col("sum_academico").alias("assigned")),
        F.struct(F.lit("W02").alias("rule"),
                 F.coalesce(F.col("rei_total_personal_apoyo"), F.lit(0)).cast("bigint").alias("declared"),
                 F.col("sum_apoyo").alias("assigned")),
    )
    return joined.select("rei_id", F.inline(warnings)).where(F.col("assigned") > F.col("declared"))
