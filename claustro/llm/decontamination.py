"""Benchmark passages in documents, found by q-gram counts and verified by banded alignment.

Every benchmark item is cut into overlapping segments. By the q-gram lemma, a
segment of m bytes found with at most k edits shares m + 1 - (k + 1) q of its
q-grams with the text, all of them on k + 1 neighbouring diagonals. So the
shared q-grams are counted in diagonal bands that overlap by half, regions
with enough of them are kept, and an alignment within the band decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claustro.llm.common import numbered, stored, utf8, without

GRAM = 8
_FILTER_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Segments:
    """Segments of one block of benchmark items and the places of their q-grams."""

    item: np.ndarray      # row of the segment's item in the block
    text: np.ndarray      # bytes of all items, padded with 0 by the longest segment
    begin: np.ndarray     # place of each segment in the text, ascending
    length: np.ndarray
    budget: np.ndarray    # edits allowed
    least: np.ndarray     # shared q-grams that the budget leaves at least
    grams: np.ndarray     # distinct q-grams, sorted
    first: np.ndarray     # first entry of each in the next three arrays, and the end
    place: np.ndarray     # where the q-gram is in the text
    low: np.ndarray       # the segments that hold it there: the first,
    high: np.ndarray      # and the one after the last
    likely: np.ndarray    # hashed q-grams, to skip most of a text at once

    @property
    def longest(self) -> int:
        return int(self.length.max(initial=1))


def normalised(text: bytes | None) -> bytes:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or b"").decode("utf-8", "replace").lower().split()).encode()


def q_grams(text: np.ndarray) -> np.ndarray:
    """The q-gram at every place, as one integer each."""
    count = len(text) - GRAM + 1
    codes, data = np.empty(max(count, 0), dtype="<u8"), text.tobytes()
    for at in range(min(GRAM, len(codes))):
        codes[at::GRAM] = np.frombuffer(data, "<u8", len(range(at, count, GRAM)), at)
    return codes


def _hashed(codes: np.ndarray) -> np.ndarray:
    return (codes * _MIX) >> np.uint64(64 - _FILTER_BITS)


def index_segments(items: list[bytes], length: int, edit_share: float) -> Segments:
    """Cut items into segments of `length` bytes, one every `length` / 16 bytes, and index their q-grams.

    A passage of 17/16 of `length` thus holds a whole segment wherever it
    starts. A shorter item is one segment. Where `edit_share` of a short
    segment would leave no shared q-gram, fewer edits are allowed. Items below
    one q-gram have no segment and are never found.
    """
    starts = np.cumsum([0] + [len(t) for t in items])
    parts = [(i, starts[i] + at, min(length, len(text))) for i, text in enumerate(items) if len(text) >= GRAM
             for at in sorted({*range(0, max(1, len(text) - length + 1), max(1, length // 16)), max(0, len(text) - length)})]
    item, begin, sizes = np.array(parts, dtype=np.int64).reshape(-1, 3).T
    budget = np.minimum((sizes * edit_share).astype(np.int64), sizes // GRAM - 1)
    text = np.frombuffer(b"".join(items) + b"\0" * int(sizes.max(initial=1)), np.uint8)
    # q-grams that run over the end of an item are in no segment.
    codes = q_grams(text)
    low = np.searchsorted(begin + sizes, np.arange(len(codes)) + GRAM)
    high = np.searchsorted(begin, np.arange(len(codes)), side="right")
    place = np.flatnonzero(low < high)
    place = place[np.argsort(codes[place], kind="stable")]
    grams, first = np.unique(codes[place], return_index=True)
    likely = np.zeros(1 << _FILTER_BITS, dtype=bool)
    likely[_hashed(grams)] = True
    return Segments(item, text, begin, sizes, budget, sizes + 1 - (budget + 1) * GRAM,
                    grams, np.append(first, len(place)), place, low[place], high[place], likely)


def _ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, one range after another, and the row of each number's range."""
    sizes = end - first
    row = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(row)) + (first - np.cumsum(sizes) + sizes)[row], row


def candidate_regions(text: np.ndarray, index: Segments) -> tuple[np.ndarray, np.ndarray]:
    """Segments and first diagonals of the bands that hold enough shared q-grams."""
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    codes = q_grams(text)
    at = np.flatnonzero(index.likely[_hashed(codes)])
    if not len(at) or not len(index.grams):
        return none
    gram = np.minimum(np.searchsorted(index.grams, codes[at]), len(index.grams) - 1)
    true = index.grams[gram] == codes[at]
    at, gram = at[true], gram[true]
    # Keep only places where the smallest count is reached within a segment's reach.
    least, reach = int(index.least.min()), int((index.length + index.budget).max())
    if len(at) < least:
        return none
    dense = np.flatnonzero(at[least - 1:] - at[:len(at) - least + 1] <= reach)
    cover = np.zeros(len(at) + 1, dtype=np.int64)
    np.add.at(cover, dense, 1)
    np.add.at(cover, dense + least, -1)
    kept = np.cumsum(cover[:-1]) > 0
    at, gram = at[kept], gram[kept]
    entry, hit = _ranges(index.first[gram], index.first[gram + 1])
    segment, row = _ranges(index.low[entry], index.high[entry])
    width = index.budget[segment] + 1
    band = ((at[hit] - index.place[entry])[row] + index.begin[segment]) // width
    span = len(text) + index.longest + 2
    keys, shared = np.unique(np.concatenate([segment * (2 * span) + band + span, segment * (2 * span) + band - 1 + span]),
                             return_counts=True)
    segment, band = keys // (2 * span), keys % (2 * span) - span
    enough = shared >= index.least[segment]
    return segment[enough], (band * (index.budget[segment] + 1))[enough]


def edits_in_band(text: np.ndarray, index: Segments, segment: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each segment into a piece of text near its band of diagonals."""
    margin = int(index.budget.max(initial=0)) + 1
    width = 4 * margin
    steps = np.arange(width)
    padded = np.concatenate([np.zeros(width, np.uint8), text, np.zeros(index.longest + 2 * width, np.uint8)])
    start = np.clip(diagonal - margin + width, 0, len(padded) - index.longest - width)
    cost = np.zeros((len(segment), width), dtype=np.int32)
    for row in range(index.longest):
        differs = padded[start[:, None] + row + steps] != index.text[index.begin[segment] + row][:, None]
        left_out = np.full_like(cost, 1 << 20)
        left_out[:, :-1] = cost[:, 1:] + 1
        now = np.minimum(cost + differs, left_out)
        now = np.minimum.accumulate(now - steps, axis=1) + steps
        cost = np.where((row < index.length[segment])[:, None], now, cost)
    return cost.min(axis=1, initial=1 << 20)


def passages(texts: list[bytes], index: Segments, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, segment, edits) of every segment found in the texts.

    Short texts are searched together and long ones in overlapping pieces, so
    memory stays bounded whatever the lengths.
    """
    overlap = 2 * index.longest + 8 * int(index.budget.max(initial=0)) + 8
    pieces: list[tuple[int, bytes]] = []
    size = 0
    for row, text in enumerate(texts):
        for at in range(0, max(1, len(text) - overlap), most_bytes):
            pieces.append((row, text[at:at + most_bytes + overlap]))
            size += len(pieces[-1][1])
            if size >= most_bytes:
                yield from _search(pieces, index)
                pieces, size = [], 0
    yield from _search(pieces, index)


def _search(pieces: list[tuple[int, bytes]], index: Segments) -> Iterator[tuple[int, int, int, int]]:
    gap = b"\0" * (int(index.budget.max(initial=0)) + 1)
    starts = np.cumsum([0] + [len(p) + len(gap) for _, p in pieces])
    text = np.frombuffer(gap.join(p for _, p in pieces), np.uint8)
    segments, diagonals = candidate_regions(text, index)
    for at in range(0, len(segments), 1 << 12):
        segment, diagonal = segments[at:at + (1 << 12)], diagonals[at:at + (1 << 12)]
        edits = edits_in_band(text, index, segment, diagonal)
        middle = diagonal + index.length[segment] // 2 + index.budget[segment]
        piece = np.clip(np.searchsorted(starts, middle, "right") - 1, 0, len(pieces) - 1)
        for k in np.flatnonzero(edits <= index.budget[segment]):
            yield pieces[piece[k]][0], int(index.item[segment[k]]), int(segment[k]), int(edits[k])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                   segment_bytes: int = 80, edit_share: float = 0.08, block_bytes: int = 4_000_000) -> DataFrame:
    """Every document and benchmark item that share a passage.

    Returns key, item, segments_found, segments (of the item) and edits (the
    fewest in a found segment), one row per pair. The benchmark is taken in
    blocks of at most about `block_bytes` of text; each is sent to all tasks
    and costs one pass over the documents. Null and empty texts hold no
    passage. Items with equal text are found together.

    Every passage of at least 17/16 of `segment_bytes` (85 bytes by default)
    is found wherever it starts in the item, with up to `edit_share` of
    `segment_bytes` edits. Items below `segment_bytes` are found as a whole.
    """
    figures = T.StructType([T.StructField(item, benchmark.schema[item].dataType),
                            *(T.StructField(n, T.IntegerType()) for n in ("segments_found", "segments", "edits"))])
    found = docs.sparkSession.createDataFrame([], T.StructType([docs.schema[key], *figures]))
    for ids, items in _blocks(benchmark.select(item, utf8(text).alias("body")), block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast((ids, vars(index_segments(items, segment_bytes, edit_share))))
        # Keys stay outside Python, whatever their type.
        pairs = F.explode(_finder(shared, figures)(utf8(text)))
        found = found.union(docs.select(key, pairs.alias("pair")).select(key, "pair.*"))
    return found


def _blocks(items: DataFrame, most_bytes: int) -> Iterator[tuple[list, list[bytes]]]:
    ids, texts, size = [], [], 0
    for ident, body in items.toLocalIterator():
        ids.append(ident)
        texts.append(normalised(body))
        size += len(texts[-1])
        if size >= most_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _finder(shared, figures: T.StructType):
    names = figures.names

    @F.pandas_udf(T.ArrayType(figures))
    def find(bodies: pd.Series) -> pd.Series:
        ids, arrays = shared.value
        index = Segments(**arrays)
        totals = np.bincount(index.item, minlength=len(ids))
        best: dict[tuple[int, int], dict[int, int]] = {}
        for row, item, segment, edits in passages([normalised(x) for x in bodies], index):
            seen = best.setdefault((row, item), {})
            seen[segment] = min(edits, seen.get(segment, edits))
        found: list[list[dict]] = [[] for _ in bodies]
        for (row, item), seen in best.items():
            found[row].append(dict(zip(names, (ids[item], len(seen), int(totals[item]), min(seen.values())))))
        return pd.Series(found, dtype="object")

    return find


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Documents that share no passage with the benchmark; all columns stay as they are."""
    rows = numbered(docs)
    found = find_benchmark(rows.select("row", F.col(f"document.{text}").alias("text")), benchmark, "row")
    return without(rows, stored(found.select("row").distinct(), "contaminated"), "row").select("document.*")
