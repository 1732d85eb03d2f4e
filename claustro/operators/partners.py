"""Research partners: the universities whose knowledge fields overlap most.

Fields are few and many universities share them, so joining universities on a
common field would emit nearly every pair. Instead universities with the same
fields count as one set, and the sets are cut into blocks of bounded size.
Each task compares one block with another by matrix products and returns only
the best partners it saw for each set; these few rows are then merged. The
products hold, for each pair, by how much it beats the set's k-th best partner
so far, so nearly all pairs are done with one multiplication and one look.
Every pair of sets is compared, and none is written or shuffled. The work
grows with the square of the number of different sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claustro.operators.overviews import field_names
from claustro.session import stored

SETS_PER_BLOCK = 50_000
FIELDS_AT_ONCE = 512
# Sets of one block and of the other that are compared at once; their product fits the processor's cache.
OWN_AT_ONCE, FIRST_OTHERS, OTHERS_AT_ONCE = 256, 32, 1024


def university_fields(universities: DataFrame, records: DataFrame, units: DataFrame) -> DataFrame:
    """(cat_id, campo): the different fields of all units of each active university."""
    active = universities.where("cat_activa").select("cat_id").distinct()
    placed = records.select("rei_id", F.col("rei_cat_id").alias("cat_id")).join(active, "cat_id", "left_semi")
    named = units.select(F.col("uni_rei_id").alias("rei_id"), F.explode(field_names("uni_campos_conocimiento")).alias("campo"))
    return named.join(placed, "rei_id").select("cat_id", "campo").distinct()


def _holds(fields: np.ndarray, sizes: np.ndarray, first: int, last: int, exact: type) -> np.ndarray:
    """0/1 matrix of sets by the fields from first up to last; `fields` has those of all sets, one set after another."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    chosen = (fields >= first) & (fields < last)
    out = np.zeros((len(sizes), last - first), dtype=exact)
    out[rows[chosen], fields[chosen] - first] = 1
    return out


def _best_partners(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function that finds, for each set of one block, its k best partners in another."""

    def parts(sets: pd.DataFrame, fields: np.ndarray, starts: list[int]) -> list[tuple]:
        """(ids, fields, sizes) of the sets from each start to the next."""
        sizes = sets["fields"].str.len().to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = sets["set_id"].to_numpy()
        return [(ids[i:j], fields[ends[i]:ends[j]], sizes[i:j]) for i, j in zip(starts, [*starts[1:], len(ids)])]

    def compare(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"set_id": [], "partner": [], "n_comunes": [], "n_juntos": []}, dtype="int64")]
        if own.empty or other.empty:
            return found[0]
        # In order of id, a later partner has to be better than an earlier one, not just as good.
        other = other.rename(columns={"partner": "set_id", "partner_fields": "fields"}).sort_values("set_id")
        names, fields = np.unique(np.concatenate([*own["fields"], *other["fields"]]), return_inverse=True)
        n_own, largest = int(own["fields"].str.len().sum()), max(own["fields"].str.len().max(), other["fields"].str.len().max())
        exact = np.float32 if 8 * largest ** 2 < 2 ** 24 else np.float64
        spans = [(i, min(i + FIELDS_AT_ONCE, len(names)), exact) for i in range(0, len(names), FIELDS_AT_ONCE)]
        # Few at first and then twice as many each time, as nearly all are better than the first ones found.
        starts = [0]
        while starts[-1] + (step := min(max(starts[-1], FIRST_OTHERS), OTHERS_AT_ONCE)) < len(other):
            starts.append(starts[-1] + step)
        others = [(ids, held, sizes, np.column_stack([_holds(held, sizes, *spans[0]), sizes, np.ones_like(sizes)]).astype(exact).T)
                  for ids, held, sizes in parts(other, fields[n_own:], starts)]
        for ids, own_fields, sizes in parts(own, fields[:n_own], list(range(0, len(own), OWN_AT_ONCE))):
            # The best so far: partner, shared fields and fields together, 0 of 1 where there is none yet.
            best = np.zeros((len(ids), k, 3), dtype=np.int64)
            best[:, :, 2] = 1
            own_first = _holds(own_fields, sizes, *spans[0])
            for partners, other_fields, other_sizes, other_first in others:
                # shared / together > s / t is the same as shared * (s + t) - s * (size + other size) > 0, in whole numbers.
                s, t = best[:, -1, 1], best[:, -1, 2]
                weight = (s + t).astype(exact)[:, None]
                gain = np.column_stack([own_first * weight, (-s).astype(exact), (-s * sizes).astype(exact)]) @ other_first
                for span in spans[1:]:
                    gain += (_holds(own_fields, sizes, *span) * weight) @ _holds(other_fields, other_sizes, *span).T
                row, column = np.divmod(np.flatnonzero(gain > 0), len(partners))
                differs = ids[row] != partners[column]
                row, column = row[differs], column[differs]
                if not len(row):
                    continue
                both = sizes[row] + other_sizes[column]
                common = (gain[row, column].astype(np.int64) + s[row] * both) // (s + t)[row]
                new = np.stack([partners[column], common, both - common], axis=1)
                changed = np.unique(row)
                rows = np.concatenate([np.repeat(changed, k), row])
                every = np.concatenate([best[changed].reshape(-1, 3), new])
                order = np.lexsort((every[:, 0], -every[:, 1] / every[:, 2], rows))
                begins = np.searchsorted(rows[order], changed)
                best[changed] = every[order[begins[:, None] + np.arange(k)]]
            row, place = np.nonzero(best[:, :, 1])
            found.append(pd.DataFrame(best[row, place], columns=["partner", "n_comunes", "n_juntos"]).assign(set_id=ids[row]))
        return pd.concat(found)[["set_id", "partner", "n_comunes", "n_juntos"]]

    return compare


def partner_universities(universities: DataFrame, records: DataFrame, units: DataFrame, k: int = 5,
                         per_block: int = SETS_PER_BLOCK) -> DataFrame:
    """The k other active universities that share most fields with each, relative to all fields of both.

    similarity is the number of shared fields over the number of different
    fields that the two have together; equal ones go by cat_id. Universities
    without a field in common are no partners.
    """
    fields = stored(university_fields(universities, records, units), "university-fields")
    numbers = stored(fields.select("campo").distinct().withColumn("field", F.monotonically_increasing_id()), "fields")
    held = stored(fields.join(numbers, "campo").groupBy("cat_id").agg(F.sort_array(F.collect_list("field")).alias("fields")),
                  "universities-with-fields")
    # A set goes by its smallest cat_id. No list needs more than its first k + 1 universities: k, and the one it is for.
    place = F.row_number().over(Window.partitionBy("fields").orderBy("cat_id"))
    sets = stored(held.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("fields").agg(
        F.min("cat_id").alias("set_id"), F.collect_list("cat_id").alias("ids")), "field-sets")
    blocks = -(-sets.count() // per_block) or 1
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = F.pmod(F.xxhash64("set_id"), F.lit(blocks)).cast("int")
    own = sets.select("set_id", "fields", block.alias("own"), every.alias("other"))
    other = sets.select(F.col("set_id").alias("partner"), F.col("fields").alias("partner_fields"), every.alias("own"), block.alias("other"))
    seen = own.groupBy("own", "other").cogroup(other.groupBy("own", "other")).applyInPandas(
        _best_partners(k), "set_id bigint, partner bigint, n_comunes bigint, n_juntos bigint")
    similarity = F.col("n_comunes") / F.col("n_juntos")
    nearest = Window.partitionBy("set_id").orderBy(F.desc("similarity"), "partner")
    best = seen.withColumn("similarity", similarity).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k)
    size = F.size("fields").cast("bigint")
    candidates = best.join(sets.select(F.col("set_id").alias("partner"), "ids"), "partner").select(
        "set_id", "n_comunes", "similarity", F.explode("ids").alias("partner_cat_id")).union(
        sets.select("set_id", size, F.lit(1.0), F.explode("ids")))
    # Per set one short list, from which each of its universities leaves out itself.
    listed = candidates.groupBy("set_id").agg(F.slice(F.sort_array(F.collect_list(F.struct(
        (-F.col("similarity")).alias("order"), "partner_cat_id", "n_comunes", "similarity"))), 1, k + 1).alias("partners"))
    members = held.join(sets.select("fields", "set_id"), "fields").select("cat_id", "set_id")
    others = F.slice(F.filter("partners", lambda p: p["partner_cat_id"] != F.col("cat_id")), 1, k)
    return members.join(listed, "set_id").select("cat_id", F.posexplode(others).alias("place", "p")).select(
        "cat_id", (F.col("place") + 1).alias("position"), "p.partner_cat_id", "p.n_comunes", "p.similarity")
