"""Joins in which very common keys are spread over many tasks.

Adaptive execution splits a skewed join only where both sides come straight
from a shuffle. Here the other side is often an aggregate, so common keys are
cut into parts beforehand: each row of the large side goes to one part of its
key, and the other side's rows for that key are repeated once per part.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most keys that are cut. Any other key holds less than this share of the rows.
MOST_KEYS = 10_000


def with_parts(df: DataFrame, keys: list[str], rows_per_part: int) -> DataFrame:
    """Add `parts`, the number of parts (1 for most) into which the row's key is to be cut.

    Only the most common keys, at most MOST_KEYS of them, are gathered and broadcast.
    """
    common = (df.groupBy(*keys).count().where((F.col("count") > rows_per_part) & reduce(
        lambda a, b: a & b, (F.col(k).isNotNull() for k in keys)))
        .orderBy(F.desc("count")).limit(MOST_KEYS)
        .select(*keys, F.ceil(F.col("count") / rows_per_part).alias("parts")))
    spark = df.sparkSession
    # Gathered once, so that both sides of a later join see the same parts.
    common = spark.createDataFrame(common.collect(), common.schema)
    return df.join(F.broadcast(common), keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("bigint")))


def spread_join(left: DataFrame, right: DataFrame, keys: list[str], row: list[str], how: str = "inner") -> DataFrame:
    """Join left, which has `parts` from with_parts, with right on `keys`.

    `row` names columns that tell the rows of left apart. `parts` must depend
    on the keys alone. Rows of left without a key match nothing and are spread too.
    """
    parts = left.groupBy(*keys).agg(F.max("parts").alias("_parts"))
    repeated = right.join(parts, keys).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)))
    place = F.xxhash64(*row)
    unmatched = reduce(or_, (F.col(k).isNull() for k in keys))
    placed = left.withColumn("_part", F.when(unmatched, place).otherwise(F.pmod(place, F.col("parts"))))
    return placed.join(repeated.drop("_parts"), [*keys, "_part"], how).drop("_part")
