"""Near-duplicate vectors: spherical k-means cells, blocked cosine products within them, one kept per group.

Identical vectors are first reduced to one with a count. Cells then grow in
number with the vectors. Two close vectors can fall on either side of a border
between cells, so a vector also visits every cell whose border with its own is
within a margin; the default margin covers all but about one in three hundred
pairs that are just similar enough, and `exact` covers them all, at the price
of more visits. A pair is counted in the first cell that both are in. Large
cells are compared block by block, in tasks of bounded size, and a task returns
a number of links for each vector and a spanning set of links, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claustro.llm.common import sized, stored
from claustro.llm.components import connected_components

# Vectors that a cell should hold of the largest label, and the most cells there are.
CELL_VECTORS, MOST_CELLS = 4_096, 8_192
# Entries (rows times width) of the sample that cells are fitted on, and rounds of fitting.
SAMPLE_ENTRIES, ROUNDS = 1 << 24, 10
# Vectors of a block, and rows of it that are multiplied at once.
BLOCK_VECTORS, ROWS_AT_ONCE = 16_384, 256
# Standard deviations of a random direction's share in one direction that the usual margin covers.
STRAYS = 3


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length 1, in double precision; a shorter one counts as ending in zeros."""
    rows = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _widened(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def spherical_k_means(unit: np.ndarray, cells: int) -> np.ndarray:
    """Directions of up to `cells` cells, fitted to rows of length 1."""
    random = np.random.default_rng(11)
    centres = unit[random.permutation(len(unit))[:cells]]
    for _ in range(ROUNDS):
        own = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(unit, -(-len(unit) // 4096))])
        order = np.argsort(own, kind="stable")
        held, starts = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(unit[order], starts)
        length = np.linalg.norm(sums, axis=1)
        centres[held[length > 0]] = (sums / np.maximum(length, 1e-300)[:, None])[length > 0]
    return centres


def cells_within(unit: np.ndarray, centres: np.ndarray, margin: float) -> list[np.ndarray]:
    """Per row, its nearest cell and those whose border with that one is within the margin."""
    close = unit @ centres.T
    own = close.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres[own] @ centres.T, 0))
    return [np.flatnonzero(row) for row in close[np.arange(len(unit)), own][:, None] - close <= margin * apart]


def _met_before(cell: int, some: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Which pairs of members are together in an earlier cell as well."""
    earlier = np.unique(np.concatenate([*some, *others]))
    earlier = earlier[earlier < cell]

    def member(cells: list[np.ndarray]) -> np.ndarray:
        return np.array([np.isin(earlier, own, assume_unique=True) for own in cells], dtype=np.float32)

    return member(some) @ member(others).T > 0 if len(earlier) else np.zeros((len(some), len(others)), dtype=bool)


def linked_in_block(unit: np.ndarray, copies: np.ndarray, rows: np.ndarray, columns: np.ndarray, min_cosine: float,
                    cell: int, cells: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Compare rows with columns, places in unit that are the same or have none in common.

    Returns for each vector how many it is linked to, copies counted, and the
    first place of those joined with it.
    """
    links, first = np.zeros(len(unit)), np.arange(len(unit))
    alike = len(rows) == len(columns) and np.array_equal(rows, columns)
    for at in range(0, len(rows), ROWS_AT_ONCE):
        part = rows[at:at + ROWS_AT_ONCE]
        near = unit[part] @ unit[columns].T >= min_cosine
        if alike:
            near[np.arange(len(part)), at + np.arange(len(part))] = False
        some, others = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(some):
            continue
        near, part, there = near[np.ix_(some, others)], part[some], columns[others]
        near &= ~_met_before(cell, [cells[i] for i in part], [cells[i] for i in there])
        links[part] += near @ copies[there]
        if not alike:
            links[there] += copies[part] @ near
        for place, hits in zip(part, near):
            joined = first[there[hits]]
            if (joined != first[place]).any():
                joined = np.unique(np.append(joined, first[place]))
                first[np.isin(first, joined)] = joined[0]
    return links, first


def _in_cells(distinct: DataFrame, min_cosine: float, exact: bool) -> DataFrame:
    """Stored distinct vectors with the cells that each is in, as columns cells and cell, a row for each cell."""
    most, n, width = (distinct.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"))
                      .agg(F.max("n"), F.sum("n"), F.max("width")).first())
    cells = min(MOST_CELLS, -(-(most or 0) // CELL_VECTORS))
    if cells <= 1:
        return distinct.withColumn("cells", F.array(F.lit(0))).withColumn("cell", F.lit(0))
    wanted = SAMPLE_ENTRIES // width
    every = max(1, n // wanted)
    sample = distinct.where(F.pmod(F.xxhash64("node"), F.lit(every)) == 0).select("vector").toPandas()["vector"]
    centres = spherical_k_means(_widened(unit_rows(sample), width), cells)
    # Of two vectors on either side of a border, one is within half their distance of it.
    margin = math.sqrt(2 - 2 * min_cosine) / 2 * (1 if exact else min(1, STRAYS / math.sqrt(width)))

    @F.pandas_udf("array<int>")
    def cells_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(cells_within(_widened(unit_rows(vectors), width), centres, margin * (1 + 1e-9)))

    return distinct.withColumn("cells", cells_of("vector")).withColumn("cell", F.explode("cells"))


def _compared(distinct: DataFrame, min_cosine: float, exact: bool) -> DataFrame:
    """For each vector and block with a link: node, links (copies counted) and other, a node it is joined with."""
    placed = stored(_in_cells(distinct, min_cosine, exact), "vector-cells")
    large = (placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
             .where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (placed.join(sized(stored(large, "large-cells")), ["label", "cell"], "left")
             .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("label", "cell", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"),
                     "own", "node", "copies", "cells", "vector"))

    def compare(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        _, cell, low, high = key
        own, nodes = members["own"].to_numpy(), members["node"].to_numpy()
        links, first = linked_in_block(unit_rows(members["vector"]), members["copies"].to_numpy(dtype=float),
                                       np.flatnonzero(own == low), np.flatnonzero(own == high), min_cosine,
                                       cell, members["cells"].tolist())
        found = links > 0
        return pd.DataFrame({"node": nodes[found], "links": links[found].astype(np.int64), "other": nodes[first[found]]})

    return dealt.groupBy("label", "cell", "low", "high").applyInPandas(compare, "node bigint, links bigint, other bigint")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93, exact: bool = False, key: str = "vec_id",
                           vector: str = "embedding", label: str = "label") -> DataFrame:
    """Groups of vectors with the same label that are linked by a cosine of min_cosine or more.

    Returns a row for each row of the table: key, n_links (other rows linked
    directly, those of the same vector included), component_id (the smallest key
    reachable over links, the row's own included) and kept (whether the row
    stands for its group: its key is the component_id). Rows with a null label,
    and vectors that are null, empty, zero or hold null or non-finite entries,
    link with nothing. A null key is no component_id unless all of a group's
    keys are null; then all its rows are kept. Further columns are not read.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable = (F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    distinct = stored(rows.where(usable).groupBy("label", "vector")
                      .agg(F.min("key").alias("first_key"), F.count("*").alias("copies"))
                      .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    compared = stored(_compared(distinct, min_cosine, exact), "vector-links")
    groups = connected_components(compared.select(F.col("node").alias("a"), F.col("other").alias("b")))
    found = stored(distinct.select("node", "first_key", "copies", "label", "vector")
                   .join(compared.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                   .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "linked-vectors")
    least = found.groupBy("component").agg(F.min("first_key").alias("component_id"))
    classes = found.join(least, "component").select(
        "label", "vector", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    linked = rows.where(usable).join(classes, ["label", "vector"]).select("key", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("key", F.lit(0).cast("bigint").alias("n_links"),
                                                                 F.col("key").alias("component_id"))
    return linked.union(alone).select(F.col("key").alias(key), "n_links", "component_id",
                                      F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
