"""Global 1-based positions and running totals without funnelling rows into one task.

A window with no partitionBy would move every row to a single task. Instead
the rows are range-partitioned on the sort keys, sorted within each partition
and stored together with their partition number and index. A row's position
is the number of rows in earlier partitions plus its index. Storing comes
first because a range exchange samples its own boundaries: if it ran twice,
the counts could belong to other partitions than the rows. Only the counts
(one row per partition) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claustro.session import new_output_dir

_ROWS_PER_PARTITION_BITS = 33  # monotonically_increasing_id() = partition << 33 | row index


def _in_order(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """The rows stored in order, with their partition (_pid) and a number that rises within it (_row)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    path = new_output_dir(spark, "positions")
    numbered.write.parquet(path)
    return (
        spark.read.schema(numbered.schema).parquet(path)
        .withColumn("_pid", F.shiftright("_row", _ROWS_PER_PARTITION_BITS))
    )


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a bigint column `name`: the row's 1-based rank in `order`.

    `order` must be a total order (end it with a unique key) so ties cannot
    make the result depend on partitioning.
    """
    stored = _in_order(df, order, partitions)
    offsets = stored.groupBy("_pid").agg(F.count("*").alias("_n")).select(
        "_pid",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
    )
    index = F.col("_row").bitwiseAND(F.lit((1 << _ROWS_PER_PARTITION_BITS) - 1))
    return (
        stored.join(F.broadcast(offsets), "_pid", "left")
        .withColumn(name, F.coalesce("_offset", F.lit(0)) + index + F.lit(1))
        .drop("_pid", "_row", "_offset")
    )


def with_totals_before(df: DataFrame, order: list[Column], totals: dict[str, Column],
                       partitions: int | None = None) -> DataFrame:
    """Add for each total a bigint column: the sum of its expression over all rows earlier in `order`.

    `order` must be a total order. Sums are taken within each partition of the
    ordered rows; only one row of sums per partition is gathered.
    """
    stored = _in_order(df.withColumns({f"_of_{name}": of.cast("bigint") for name, of in totals.items()}), order, partitions)
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = stored.groupBy("_pid").agg(*(F.sum(f"_of_{name}").alias(f"_sum_{name}") for name in totals))
    offsets = sums.select("_pid", *(F.sum(f"_sum_{name}").over(earlier).alias(f"_offset_{name}") for name in totals))
    within = Window.partitionBy("_pid").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return stored.join(F.broadcast(offsets), "_pid").select(*df.columns, *(
        (F.coalesce(f"_offset_{name}", F.lit(0)) + F.coalesce(F.sum(f"_of_{name}").over(within), F.lit(0))).alias(name)
        for name in totals))
