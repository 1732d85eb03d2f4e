"""Near-duplicate documents by SimHash, linked through the points of a covering code.

A document's fingerprint has 64 bits. The codewords of the Hamming code over
the first 63 bits serve as anchors: every bit pattern lies within one bit of
exactly one of them. Two fingerprints that differ in up to t bits have a
pattern half-way between them, so the anchor of that pattern is within
1 + ceil(t / 2) bits of both. Each fingerprint is therefore copied to all
anchors within that radius (32 for t = 2) and compared only with the others
there. An anchor has a bounded neighbourhood, so no group grows with the data.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claustro.llm.common import stored, utf8
from claustro.llm.components import connected_components

CODE_BITS = 63
HASH_SEED = 42
# Shingle hashes whose bits are counted at once, to bound memory on long texts.
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a text's word shingles; 0 without a word.

    Words are runs without ASCII white space, A-Z in lower case. Repeated
    shingles count each time. A text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, dtype=np.int64)
    digest = partial(xxhash.xxh64_digest, seed=HASH_SEED)
    for at in range(0, total, HASHES_AT_ONCE):
        part = words[at:min(at + HASHES_AT_ONCE, total) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.frombuffer(b"".join(map(digest, shingles)), dtype=np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and fingerprint (bigint) of every document; a null text counts as empty."""

    @F.pandas_udf("bigint")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle_words) for x in texts], dtype="int64")

    return docs.select(key, of_text(utf8(text)).alias("fingerprint"))


def _anchor_offsets(radius: int) -> list[tuple[int, int]]:
    """(syndrome, bits to flip) for every way to reach a codeword within the radius."""
    return [(reduce(lambda x, y: x ^ y, places, 0), sum(1 << (p - 1) for p in places))
            for weight in range(radius + 1) for places in combinations(range(1, CODE_BITS + 1), weight)]


def _syndrome(column: str) -> F.Column:
    """XOR of the numbered places of the set bits: 0 for a codeword."""
    checks = [sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> k & 1) for k in range(6)]
    parity = [F.bit_count(F.col(column).bitwiseAND(F.lit(c))) % 2 * (1 << k) for k, c in enumerate(checks)]
    return reduce(lambda x, y: x + y, parity).cast("int")


def _spanning_links(points: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join the same points as all pairs within the distance do."""
    left, links = np.sort(points), []
    while len(left):
        root, frontier, left = left[0], [left[0]], left[1:]
        while frontier and len(left):
            near = np.bitwise_count((left ^ frontier.pop()).view(np.uint64)) <= max_distance
            frontier.extend(left[near])
            links.extend((int(x), int(root)) for x in left[near])
            left = left[~near]
    return links


def fingerprint_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the distance, found per anchor.

    distinct: column fingerprint without repeats. Pairs already connected
    through others at the same anchor are not listed again.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    spark = distinct.sparkSession
    offsets = spark.createDataFrame(_anchor_offsets(1 + (max_distance + 1) // 2), "syndrome int, flips bigint")
    near = (distinct.withColumn("syndrome", _syndrome("fingerprint"))
            .join(F.broadcast(offsets), "syndrome")
            .select((F.col("fingerprint").bitwiseXOR(F.col("flips"))).bitwiseAND(F.lit((1 << CODE_BITS) - 1)).alias("anchor"),
                    "fingerprint"))
    shared = near.groupBy("anchor").agg(F.collect_list("fingerprint").alias("points")).where(F.size("points") > 1)

    @F.pandas_udf(T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])))
    def linked(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _spanning_links(np.asarray(g, dtype=np.int64), max_distance)]
                          for g in groups])

    return shared.select(F.explode(linked("points")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of every document.

    Returns key, fingerprint (bigint) and component_id: the smallest key
    reachable over documents whose fingerprints differ in at most
    max_distance bits, the document itself included. Texts without a word
    have fingerprint 0 and are linked like others. Further columns of docs
    are not read; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words, key, text), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first_key")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    linked = stored(linked.withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint"), "linked-fingerprints")
    least = linked.groupBy("component").agg(F.min("first_key").alias("component_id"))
    grouped = linked.join(least, "component").select("fingerprint", "component_id")
    classes = stored(distinct.join(grouped, "fingerprint", "left")
                     .select("fingerprint", F.coalesce("component_id", "first_key").alias("component_id")), "classes")
    return prints.join(classes, "fingerprint").select(key, "fingerprint", "component_id")
