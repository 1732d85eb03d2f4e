"""Exact search for the k best inner products, as a Voronoi join.

Pivots split the vectors into cells, and large cells are split further into
parts of bounded size. A part's summary is its pivot and its radius: within
it, no vector's product with a query q exceeds q·pivot + |q|·radius. Products
with a fixed set of landmark rows show what a query's k best reach at least,
so a query goes only to parts that can hold something as good. Each part is
held in memory once while its queries stream past.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claustro.llm.common import stored

PIVOTS, LANDMARKS = 64, 1024
# Vectors of a part, at most about, and the fewest parts that all vectors together are split into.
PART_VECTORS, FEWEST_PARTS = 65_536, 128
QUERIES_AT_ONCE = 256


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one counts as ending in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def best_of_part(products: np.ndarray, keys: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per query, the places of its k best products from `least` on; ties go to the first places (keys ascend)."""
    for row, (own, floor) in enumerate(zip(products, least)):
        if len(own) > k:
            floor = max(floor, np.partition(own, len(own) - k)[len(own) - k])
        above, ties = np.flatnonzero(own > floor), np.flatnonzero(own == floor)
        yield row, np.concatenate([above, ties[:max(0, k - len(above))]])


def best_products(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k rows with the highest inner product for every query row.

    Returns query_id, rank (from 1), key and score (double), ties to the
    smaller key; fewer than k rows if there are no more. A row is no candidate
    for a query with its own key. Rows without a key, and vectors that are
    null or hold null or non-finite components, take no part. Of query rows
    with one key, one is searched for. Products are exact for whole numbers
    while they stay below 2**53.
    """
    usable = F.col(key).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(usable).select(F.col(key).cast("bigint").alias("key"), F.col(vector).cast("array<double>").alias("vector"),
                                        F.coalesce(is_query, F.lit(False)).alias("asks"))
    landmarks = rows.orderBy(F.xxhash64("key"), "key").limit(LANDMARKS).collect()
    width = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    marks = _matrix(pd.Series([r["vector"] for r in landmarks], dtype="object"), width)
    mark_keys = np.array([r["key"] for r in landmarks], dtype=np.int64)
    pivots = marks[:PIVOTS]

    @F.pandas_udf("cell int, distance double")
    def nearest_pivot(found: pd.Series) -> pd.DataFrame:
        x = _matrix(found, width)
        squares = (x ** 2).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots ** 2).sum(axis=1)
        return pd.DataFrame({"cell": squares.argmin(axis=1), "distance": np.sqrt(np.maximum(squares.min(axis=1), 0))})

    cells = stored(rows.withColumn("at", nearest_pivot("vector")).select("key", "vector", "asks", "at.*"), "vector-cells")
    summary = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).orderBy("cell").collect()
    most = min(PART_VECTORS, sum(r["n"] for r in summary) // FEWEST_PARTS + 1)
    parts = np.array([-(-r["n"] // most) for r in summary], dtype=np.int64)
    first_part = np.cumsum(parts) - parts
    centres, radii = pivots[[r["cell"] for r in summary]], np.array([r["radius"] for r in summary])

    @F.pandas_udf(T.StructType([T.StructField("least", T.DoubleType()), T.StructField("parts", T.ArrayType(T.IntegerType()))]))
    def reachable(keys: pd.Series, found: pd.Series) -> pd.DataFrame:
        x = _matrix(found, width)
        known = np.where(keys.to_numpy()[:, None] == mark_keys, -np.inf, x @ marks.T)
        least = np.sort(known, axis=1)[:, -k] if len(mark_keys) >= k else np.full(len(x), -np.inf)
        # The bound is widened a little for rounding.
        bound = x @ centres.T + np.sqrt((x ** 2).sum(axis=1))[:, None] * radii * (1 + 1e-9) + 1e-6
        return pd.DataFrame({"least": least, "parts": [
            np.concatenate([np.arange(first_part[c], first_part[c] + parts[c]) for c in np.flatnonzero(row)] or [np.empty(0)])
            .astype(np.int32) for row in bound >= least[:, None]]})

    starts = F.create_map(*(F.lit(int(v)) for r, at in zip(summary, first_part) for v in (r["cell"], at)))
    counts = F.create_map(*(F.lit(int(v)) for r, n in zip(summary, parts) for v in (r["cell"], n)))
    part = (starts[F.col("cell")] + F.pmod(F.xxhash64("key", F.lit(1)), counts[F.col("cell")])).cast("int")
    if not summary:
        part = F.lit(0)
    held = cells.select(part.alias("part"), F.lit(False).alias("asks"), "key", "vector", F.lit(None).cast("double").alias("least"))
    sent = (cells.where("asks").dropDuplicates(["key"]).select("key", "vector", reachable("key", "vector").alias("to"))
            .select(F.explode("to.parts").alias("part"), F.lit(True).alias("asks"), "key", "vector", "to.least"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, pending, keys, data = None, [], None, None
        for batch in batches:
            for (now, asks), group in batch.groupby(["part", "asks"], sort=True):
                if now != at:
                    at, pending, data = now, [], None
                if not asks:
                    pending.append(group)
                    continue
                if data is None and pending:
                    every = pd.concat(pending)
                    keys, data, pending = every["key"].to_numpy(), _matrix(every["vector"], width), []
                for start in range(0, len(group) if data is not None else 0, QUERIES_AT_ONCE):
                    block = group.iloc[start:start + QUERIES_AT_ONCE]
                    asked = block["key"].to_numpy()
                    products = _matrix(block["vector"], width) @ data.T
                    products[asked[:, None] == keys] = -np.inf
                    found = list(best_of_part(products, keys, block["least"].to_numpy(), k))
                    row = np.repeat([r for r, _ in found], [len(p) for _, p in found])
                    place = np.concatenate([p for _, p in found])
                    best = pd.DataFrame({"query_id": asked[row], "key": keys[place], "score": products[row, place]})
                    yield best[best["score"] > -np.inf]

    best = (held.union(sent).repartition("part").sortWithinPartitions("part", "asks", "key")
            .mapInPandas(solve, "query_id bigint, key bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")
