"""Spelling variants of a vocabulary: words one letter apart, and the common form each belongs to.

Two words that differ by one inserted, deleted or replaced code point agree in
one half: an edit in the first half leaves the second as it is, and the other
way round. Words are therefore dealt out twice, by either half, into shards of
bounded size. Within a shard an index holds, for each position and letter, the
set of words with that letter there, one bit a word. A query is looked up
letter by letter against all words at once: one bit set tracks the words
without a difference so far and one those with a single difference, reading
from shifted positions where the lengths differ.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claustro.llm.common import sized, stored

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words that the index of a shard should hold, and those at which a shard with a very common half is sliced.
SHARD_WORDS, SLICE_WORDS = 4_096, 65_536
# 64-bit words of a bit set over all queries that are looked up at once.
BITS_AT_ONCE = 1 << 17


def letter_runs(docs: DataFrame, least_length: int = 7, text: str = "text") -> DataFrame:
    """Every run of letters in the texts, A-Z in lower case, as column `word` beside the columns of docs but the text.

    Runs of fewer than least_length code points are left out. A null text has none.
    """
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return (docs.select(*(c for c in docs.columns if c not in (text, "word")), F.explode(runs).alias("word"))
            .withColumn("word", F.translate("word", UPPER, LOWER)))


def code_points(words: list[str], length: int) -> np.ndarray:
    """One row of code points a word; all have the given length."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(-1, length)


def one_edit_apart(held: list[str], asked: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (asked, held) of all pairs that differ by exactly one replaced or missing code point.

    held: distinct words of `length` code points. asked: words that are all as long, or all one shorter.
    """
    if not held or not asked:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    letters, places = np.unique(code_points(held, length), return_inverse=True)
    places = places.reshape(-1, length)
    width = -(-len(held) // 64)
    # A set for each position and letter; the last letter stands for all others, the last position for the end.
    sets = np.zeros((length + 1, len(letters) + 1, width * 8), dtype=np.uint8)
    for at in range(length):
        for letter in np.unique(places[:, at]):
            bits = np.packbits(places[:, at] == letter, bitorder="little")
            sets[at, letter, :len(bits)] = bits
    sets = sets.view(np.uint64)
    every = np.zeros(width * 8, dtype=np.uint8)
    every[:-(-len(held) // 8)] = np.packbits(np.ones(len(held), dtype=bool), bitorder="little")
    shorter = len(asked[0]) < length
    queries = code_points(asked, length - shorter)
    found = np.minimum(np.searchsorted(letters, queries), len(letters) - 1)
    queries = np.where(letters[found] == queries, found, len(letters))
    pairs, step = [], max(1, BITS_AT_ONCE // width)
    for start in range(0, len(queries), step):
        block = queries[start:start + step]
        same = np.repeat(every.view(np.uint64)[None], len(block), axis=0)
        differs = same.copy() if shorter else np.zeros_like(same)
        for at, letter in enumerate(block.T):
            here = sets[at, letter]
            if shorter:
                same &= here
                differs = differs & sets[at + 1, letter] | same
            else:
                differs = differs & here | same & ~here
                same &= here
        row, word = np.nonzero(differs)
        hit, bit = np.nonzero(np.unpackbits(differs[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        pairs.append((start + row[hit], word[hit] * 64 + bit))
    return tuple(np.concatenate(side) for side in zip(*pairs))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that are one code point apart, in both directions: word, near, near_n.

    words: stored columns word (distinct, two code points or more) and n.
    """
    lengths = words.groupBy(F.length("word").alias("length")).agg(F.ceil(F.count("*") * 2 / SHARD_WORDS).alias("shards"))
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("length")
    half = F.floor(F.col("length") / 2).cast("int")
    halves = F.explode(F.array(F.concat(F.lit("<"), F.left("word", half)),
                               F.concat(F.lit(">"), F.right("word", F.col("length") - half))))
    dealt = (words.select("word", "n", longer).join(F.broadcast(lengths), "length")
             .select("word", "n", "length", "shards", halves.alias("half"))
             .select("word", "n", "length", F.pmod(F.xxhash64("half"), "shards").alias("shard")).distinct())
    full = (dealt.groupBy("length", "shard").agg(F.ceil(F.count("*") / SLICE_WORDS).alias("slices"))
            .where("slices > 1"))
    slices = F.coalesce("slices", F.lit(1))
    dealt = (dealt.join(sized(stored(full, "full-shards")), ["length", "shard"], "left")
             .select("*", F.explode(F.sequence(F.lit(0), (slices - 1).cast("int"))).alias("slice"))
             .withColumn("held", (F.length("word") == F.col("length")) & (F.pmod(F.xxhash64("word"), slices) == F.col("slice"))))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        held, size = rows[rows["held"]], rows["word"].str.len()
        pairs = []
        for length in (key[0], key[0] - 1):
            asked = rows[size == length]
            one, other = one_edit_apart(held["word"].tolist(), asked["word"].tolist(), key[0])
            one, other = asked.iloc[one], held.iloc[other]
            both = [(one, other), (other, one)] if length < key[0] else [(one, other)]
            pairs += [pd.DataFrame({"word": a["word"].to_numpy(), "near": b["word"].to_numpy(), "near_n": b["n"].to_numpy()})
                      for a, b in both]
        return pd.concat(pairs)

    return (dealt.groupBy("length", "shard", "slice").applyInPandas(compare, "word string, near string, near_n bigint")
            .distinct())


def spelling_variants(occurrences: DataFrame, least_length: int = 7, least_count: int = 2, times_as_common: int = 10) -> DataFrame:
    """The form that each word of a corpus is a variant of.

    occurrences: a row with column `word` for each occurrence; null words, words
    of fewer than least_length code points and those that occur fewer than
    least_count times are left out. Further columns are not read.

    Returns word, form, root, n, n_near, form_n. n counts the occurrences and
    n_near the words one code point apart. form is the most common of those
    (ties: the smallest in code-point order) if it is at least times_as_common
    times as common as the word, else null, and form_n how often it occurs.
    root follows the forms to the last; it is the word itself where there is no
    form. An empty table gives an empty result.
    """
    if least_length < 2 or times_as_common < 2:
        raise ValueError("least_length and times_as_common must be at least 2")
    words = stored(occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    fits = -F.col("best.n") >= F.col("n") * times_as_common
    found = stored(words.join(near, "word", "left")
                   .select("word", F.when(fits, F.col("best.near")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                           F.when(fits, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each step to a form multiplies n, which bounds their number; each round doubles the steps taken.
    steps = math.log(max(1, found.agg(F.max("n")).first()[0] or 1), times_as_common)
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root")), "roots")
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
