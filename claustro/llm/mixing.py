"""Mixing sources to target weights by subset-sum budget fitting.

Each source gets a word budget from its weight. Whole repeats of the source
cover most of it. For the rest, documents are counted by exact length, a
bounded-knapsack dynamic program picks how many of each length add up to the
remaining budget, and that many documents of each length are drawn by a
seeded order. Only counts by length are planned with, never documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise
from random import Random

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claustro.functions.ordering import with_position
from claustro.llm.common import sized, stored

WORD = r"[^\x20\x09-\x0D]+"
# Parts of the seeded order in which documents of one length are ranked, so
# that a length shared by very many documents is split over tasks.
DRAW_PARTS = 4096
# Documents of mean length whose words are left to the knapsack.
PUT_BACK = 8


def word_targets(sources: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Word targets of sources that share all words by weight.

    sources: source_no (from 1), source_size. Weights repeat in the order of
    source_no. A target stops at most_repeats times the source's size; the
    excess is shared among the others by weight until none is above. Each
    step reads three sums from the stored table.
    """
    turn = (F.col("source_no") - 1) % len(weights) + 1
    sources = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int")))
    cap = most_repeats * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate, capped = 0.0, -1
    while True:
        above = F.col("weight") * rate >= cap if capped >= 0 else F.col("source_size") == 0
        now, held, weight = sources.agg(F.coalesce(F.sum(above.cast("int")), F.lit(0)),
                                        F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)),
                                        F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0))).first()
        if now == capped or not weight:
            break
        rate, capped = max(0.0, total - held) / weight, now
    return sources.withColumn("target", F.least(F.col("weight") * rate, cap)).drop("weight")


def fit_budget(lengths: list[int], counts: list[int], budget: int, exact_below: int = 1 << 16) -> list[int]:
    """How many documents of each length to take so that their words come nearest to the budget.

    First every run of lengths gives the same share of its documents, also where
    each length has only one, so that length does not decide what enters. A few
    documents of drawn lengths are then put back, and a bounded knapsack over
    all that are left closes the gap: a bit set holds the sums that can be
    reached with the first lengths, each in chunks of 1, 2, 4, ... documents.
    """
    counts = [c if n else 0 for n, c in zip(lengths, counts)]
    total, documents = sum(n * c for n, c in zip(lengths, counts)), sum(counts)
    if not total:
        return counts
    upto = [(2 * c * budget + total) // (2 * total) for c in accumulate(counts, initial=0)]
    taken = [high - low for low, high in pairwise(upto)]
    gap = budget - sum(n * t for n, t in zip(lengths, taken))
    drawn = Random(7).sample(range(len(lengths)), len(lengths))
    slack = min(budget, PUT_BACK * total // documents, exact_below)
    for i in drawn:
        if gap < slack and taken[i]:
            back = min(taken[i], -(-(slack - gap) // lengths[i]))
            taken[i], gap = taken[i] - back, gap + back * lengths[i]
    for i in drawn:
        if gap >= exact_below and lengths[i]:
            more = min(counts[i] - taken[i], gap // lengths[i])
            taken[i], gap = taken[i] + more, gap - more * lengths[i]
    # Sums a little above the gap may come nearer to it than any below.
    most = 2 * gap
    sums, steps = [1], []
    for i in drawn:
        length = lengths[i]
        left, chunk = min(counts[i] - taken[i], most // length if length else 0), 1
        while left > 0 and not sums[-1] >> gap & 1:
            chunk_now = min(chunk, left)
            sums.append((sums[-1] | sums[-1] << chunk_now * length) & ((1 << most + 1) - 1))
            steps.append((i, chunk_now))
            left, chunk = left - chunk_now, chunk * 2
    reached = sums[-1]
    below = (reached & ((1 << gap + 1) - 1)).bit_length() - 1
    higher = reached >> gap + 1
    above = gap + (higher & -higher).bit_length() if higher else None
    at = above if above is not None and above - gap < gap - below else below
    for (i, chunk), before in zip(reversed(steps), reversed(sums[:-1])):
        if not before >> at & 1:
            taken[i], at = taken[i] + chunk, at - chunk * lengths[i]
    return taken


def _plan(group: pd.DataFrame) -> pd.DataFrame:
    """Repeats of all documents of a source and further documents by length."""
    group = group.sort_values("size")
    size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    repeats = int(target // size) if size else 0
    budget = round(target - repeats * size)
    more = fit_budget(group["size"].tolist(), group["documents"].tolist(), budget)
    return pd.DataFrame({"source_no": group["source_no"], "size": group["size"], "repeats": repeats, "more": more})


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 42,
                key: str = "doc_id", text: str = "text", source: str = "source", row: str | None = None) -> DataFrame:
    """How many times each document enters the mix.

    Returns key, size (words; 0 for a null text), source_size, target (words
    of the document's source in all and in the mix), copies and taken (copies
    times size). Sources are taken in code-point order, null last, and get
    the weights in turn; a null source is a source. Documents without a word
    have no copies. The same rows and seed give the same mix.

    Keys may be null or repeat; each row is counted and drawn by itself. To
    tell such rows apart, name a column that numbers them as `row`; it is
    returned in place of the key. Of rows with the same key and length, those
    with the lowest numbers are drawn first.
    """
    ident = row or key
    body = F.coalesce(F.col(text), F.lit(""))
    # Rows without a key are spread by their number.
    drawn_by = F.when(F.col(key).isNull(), F.xxhash64(F.lit(seed), ident)).otherwise(F.xxhash64(F.lit(seed), key))
    order = F.pmod(drawn_by, F.lit(DRAW_PARTS)).cast("int")
    sizes = stored(docs.select(*dict.fromkeys([key, ident]), F.col(source).alias("source"), F.regexp_count(body, F.lit(WORD)).cast("bigint").alias("size"),
                               order.alias("part")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = stored(with_position(totals, [F.col("source").asc_nulls_last()], "source_no"), "mix-sources")
    targets = sized(stored(word_targets(numbered, weights, most_repeats), "mix-targets"))
    cells = stored(sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
                   .groupBy("source_no", "source_size", "target", "size", "part").agg(F.count("*").alias("documents")), "mix-cells")
    lengths = cells.groupBy("source_no", "source_size", "target", "size").agg(F.sum("documents").alias("documents"))
    plan = stored(lengths.groupBy("source_no").applyInPandas(_plan, "source_no bigint, size bigint, repeats bigint, more bigint"),
                  "mix-plan")
    before = F.coalesce(F.sum("documents").over(Window.partitionBy("source_no", "size").orderBy("part")
                                                .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quotas = stored(cells.withColumn("before", before).join(plan, ["source_no", "size"])
                    .select("source_no", "source_size", "target", "size", "part", "repeats",
                            F.greatest(F.col("more") - F.col("before"), F.lit(0)).alias("quota")), "mix-quotas")
    rank = F.row_number().over(Window.partitionBy("source_no", "size", "part").orderBy(F.xxhash64(key, F.lit(seed)), key, ident))
    drawn = (sizes.join(targets.select("source", "source_no"), sizes["source"].eqNullSafe(targets["source"]))
             .select(*dict.fromkeys([key, ident]), "source_no", sizes["size"], "part").withColumn("rank", rank)
             .join(quotas, ["source_no", "size", "part"]))
    copies = F.when(F.col("size") > 0, F.col("repeats") + (F.col("rank") <= F.col("quota")).cast("bigint")).otherwise(F.lit(0))
    return (drawn.withColumn("copies", copies)
            .select(ident, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
