"""Loading rows under declared constraints, with the result of inserting them one at a time.

A row is refused when a value that must be unique is taken by a row loaded
before it. Whether an earlier row was loaded depends on rows before that one,
so one comparison with the first holder of each value is not enough. Rows
whose unique values nobody else holds are loaded at once. The others are
decided in rounds: an undecided row that comes first for all its values is
loaded, and the undecided rows that share a value with it are refused. A round
costs a few aggregations over the undecided rows; there are as many rounds as
the longest chain in which each decision waits for the one before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claustro.operators import audit
from claustro.session import stored


def refused_repeats(rows: DataFrame, order: str, unique: list[list[str]]) -> DataFrame:
    """Values of `order` of the rows refused when rows are loaded one at a time in that order.

    order: a column without nulls or repeats. unique: lists of columns whose
    values together may be loaded once. Text compares exactly; values with a
    null take no part.
    """
    def claimed(number: int, columns: list[str]) -> Column:
        values = F.array(F.lit(str(number)), *(F.col(c).cast("string") for c in columns))
        return F.when(reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in columns)), values)

    every = F.array_compact(F.array(*(claimed(i, columns) for i, columns in enumerate(unique))))
    claims = rows.select(F.col(order).alias("row"), F.explode(every).alias("value"))
    shared = stored(claims.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value"), "shared-values")
    contested = claims.join(shared, "value").select("row").distinct()
    undecided = stored(claims.join(contested, "row", "left_semi"), "undecided")
    refused = []
    while not undecided.isEmpty():
        first = stored(undecided.groupBy("value").agg(F.min("row").alias("first")), "first-rows")
        held = undecided.join(first, "value")
        loaded = stored(held.groupBy("row").agg(F.bool_and(F.col("row") == F.col("first")).alias("loaded"))
                        .where("loaded").select("row"), "loaded-rows")
        taken = first.join(loaded, F.col("first") == F.col("row"), "left_semi").select("value")
        now = stored(undecided.join(taken, "value", "left_semi").join(loaded, "row", "left_anti").select("row").distinct(), "refused-rows")
        refused.append(now)
        undecided = stored(undecided.join(loaded, "row", "left_anti").join(now, "row", "left_anti"), "undecided")
    return reduce(DataFrame.union, refused, claims.select("row").limit(0)).withColumnRenamed("row", order)


# Tables in the order in which they are loaded, with the parent that a row must have.
PARENTS = {child: (key, parent, parent_key) for child, _, key, parent, parent_key in audit.FOREIGN_KEYS}


def restore_tables(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(loaded rows, rejected rows with a reason) of the four stored tables, as stored DataFrames.

    The result is that of inserting the rows one at a time into empty tables
    with the declared constraints: the universities first, then records,
    units and projects, each by ascending id. The reason is the first that
    applies: invalid (a column rule fails), missing_parent (the parent was not
    loaded, so a rejected record takes its units and projects with it) or
    duplicate (a row loaded before holds a value that must be unique). Of rows
    that share an id one is loaded; rows without an id are invalid.
    """
    loaded, rejected = {}, {}
    for name, ident in audit.ID_COLUMN.items():
        columns = tables[name].columns
        # Ids can repeat in an unaudited table, so rows are loaded by id and then by a number of their own.
        rows = stored(tables[name].withColumn("_row", F.monotonically_increasing_id()), f"unaudited-{name}")
        reason = F.when(F.col(ident).isNull() | audit.breaks_column_rule(name), "invalid")
        if name in PARENTS:
            key, parent, parent_key = PARENTS[name]
            there = loaded[parent].select(F.col(parent_key).alias("_parent"))
            rows = rows.join(there, rows[key] == there["_parent"], "left")
            reason = reason.when(F.col("_parent").isNull(), "missing_parent")
        judged = stored(rows.select(*columns, F.struct(ident, "_row").alias("_at"), reason.alias("reason")), f"judged-{name}")
        repeats = refused_repeats(judged.where("reason IS NULL"), "_at", audit.UNIQUE_KEYS[name])
        judged = stored(judged.join(repeats.withColumn("_repeats", F.lit(True)), "_at", "left")
                        .select(*columns, F.coalesce("reason", F.when(F.col("_repeats"), "duplicate")).alias("reason")),
                        f"decided-{name}")
        loaded[name] = judged.where("reason IS NULL").select(*columns)
        rejected[name] = judged.where("reason IS NOT NULL")
    return loaded, rejected
