"""Language-model scores from a trie of word pairs in memory-mapped files.

The first level of the trie holds every word of the training texts with its
count; the second holds the words that follow it. Monotone pointers in
Elias-Fano form lead from a word to its successors, which are searched within
that range only. Tasks count pairs in blocks and send them, packed, to the file
that holds their first word's range of hashes; each file is built by one task.
Where the shared folder can be opened as a folder, workers map the files there
and read only the pages they search; elsewhere every executor fetches them.

A pair's probability is its discounted share of the first word's count, plus
what the discount leaves times the second word's own probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote, urlsplit

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.llm.common import utf8
from claustro.session import new_output_dir

# The token that ends every text; also the context of its first word.
END = 0
ADDED = 0.1
# Logarithms to base 10 are kept as multiples of this in 16 bits.
STEP = 1 / 4096
TOKENS_AT_ONCE = 1 << 20
BYTES_AT_ONCE = 1 << 20
# Bytes of training text for each trie file, about; and the fewest files, so that building them is shared out.
FILE_TEXT, FEWEST_FILES = 32_000_000, 48

# Twelve numbers before the arrays of a file.
HEADER_BYTES = 96

_hash = partial(xxhash.xxh64_intdigest, seed=7)


def pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces of bounded length, cut at white space where there is any."""
    at = 0
    while len(text) - at > BYTES_AT_ONCE:
        cut = max(text.rfind(b" ", at, at + BYTES_AT_ONCE), text.rfind(b"\n", at, at + BYTES_AT_ONCE))
        if cut <= at:
            found = [x for x in (text.find(b" ", at + BYTES_AT_ONCE), text.find(b"\n", at + BYTES_AT_ONCE)) if x > 0]
            cut = min(found, default=len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def token_blocks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text row, token and token before it, for all tokens of the texts in blocks of bounded size.

    Words are runs without ASCII white space, A-Z in lower case, as 64-bit
    hashes. Each text, also a null one, ends with END.
    """
    rows, tokens, before, size = [], [], [], 0
    for row, text in enumerate(texts):
        last = np.array([END], dtype=np.int64)
        parts = list(pieces((text or b"").lower()))
        for k, part in enumerate(parts):
            words = part.split()
            hashes = np.fromiter(map(_hash, words), np.uint64, len(words)).view(np.int64)
            if k == len(parts) - 1:
                hashes = np.append(hashes, END)
            rows.append(np.full(len(hashes), row))
            tokens.append(hashes)
            before.append(np.concatenate([last, hashes])[:-1])
            last, size = np.concatenate([last, hashes])[-1:], size + len(hashes)
            if size >= TOKENS_AT_ONCE:
                yield np.concatenate(rows), np.concatenate(tokens), np.concatenate(before)
                rows, tokens, before, size = [], [], [], 0
    if size:
        yield np.concatenate(rows), np.concatenate(tokens), np.concatenate(before)


def successor_key(tokens: np.ndarray) -> np.ndarray:
    """The 32 bits of a token's hash by which it is found among a word's successors."""
    return (tokens.view(np.uint64) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


class Monotone:
    """A non-decreasing integer sequence in Elias-Fano form.

    The lowest 8 bits of each number are kept as they are; the rest is written
    as gaps of zero bits between one bit per number. The k-th number's upper
    part is the place of the k-th one bit less k.
    """

    def __init__(self, low: np.ndarray, bits: np.ndarray, ones: np.ndarray):
        self.low, self.bits, self.ones = low, bits, ones

    @classmethod
    def of(cls, numbers: np.ndarray) -> Monotone:
        """Encode non-negative numbers in ascending order."""
        places = (numbers >> 8) + np.arange(len(numbers))
        flags = np.zeros((int(places[-1]) // 64 + 1) * 64 if len(places) else 0, dtype=np.uint8)
        flags[places] = 1
        bits = np.packbits(flags, bitorder="little").view(np.uint64)
        return cls((numbers & 255).astype(np.uint8), bits, np.cumsum(np.bitwise_count(bits), dtype=np.int64))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, at, side="right")
        left = at - np.where(word > 0, self.ones[word - 1], 0)
        bits, place = self.bits[word], np.zeros(len(at), dtype=np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
            higher = left >= below
            left = left - below * higher
            place += half * higher
            bits = np.where(higher, bits >> np.uint64(half), bits)
        return (word * 64 + place - at << 8) + self.low[at]


@dataclass(frozen=True)
class Trie:
    """One file of the trie: a range of words with their successors."""

    words: np.ndarray       # in ascending order
    counts: np.ndarray      # how often each occurs
    followed: np.ndarray    # sum of the counts of its successors
    pointers: Monotone      # first successor of each word, and the end
    successors: np.ndarray  # ascending within each word
    times: np.ndarray       # log10 of each successor's count, in steps

    def to_bytes(self) -> bytes:
        """All arrays one after another, each from a multiple of 8 bytes, after their lengths and the file's totals.

        The totals are tokens, words and the successors seen once and twice.
        """
        arrays = (self.words, self.counts, self.followed, self.pointers.low, self.pointers.bits, self.pointers.ones,
                  self.successors, self.times)
        seen = [np.count_nonzero(self.times == np.round(np.log10(n) / STEP)) for n in (1, 2)]
        return b"".join([np.array([*map(len, arrays), self.counts.sum(), len(self.words), *seen], dtype=np.int64).tobytes(),
                         *(a.tobytes() + b"\0" * (-a.nbytes % 8) for a in arrays)])

    @classmethod
    def mapped(cls, path: str) -> Trie:
        """The trie of a file, read only where it is searched."""
        data, arrays = np.memmap(path, dtype=np.uint8, mode="r"), []
        at = HEADER_BYTES
        for size, kind in zip(data[:at].view(np.int64), ("i8", "i8", "i8", "u1", "u8", "i8", "u4", "u2")):
            end = at + int(size) * np.dtype(kind).itemsize
            arrays.append(data[at:end].view(kind))
            at = end + -end % 8
        return cls(*arrays[:3], Monotone(*arrays[3:6]), *arrays[6:])

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word in the file, and whether it is there at all."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words

    def times_after(self, at: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """How often each successor came after the word at each place; 0 if not listed there."""
        if not len(self.successors):
            return np.zeros(len(at))
        low, end = self.pointers[at], self.pointers[at + 1]
        high = end.copy()
        while (low < high).any():
            middle = (low + high) // 2
            after = (low < high) & (self.successors[np.minimum(middle, len(self.successors) - 1)] < successors)
            low, high = np.where(after, middle + 1, low), np.where(after, high, np.minimum(middle, high))
        place = np.minimum(low, len(self.successors) - 1)
        listed = (low < end) & (self.successors[place] == successors)
        return np.where(listed, 10.0 ** (STEP * self.times[place]), 0.0)


PACKED = "part int, words binary, successors binary, counts binary, pairs binary"


def pack_pairs(before: np.ndarray, tokens: np.ndarray, parts: int) -> pd.DataFrame:
    """The distinct pairs of a block of tokens with their counts, a row of packed arrays for each part.

    pairs holds the number of successors of each word. A part is a range of
    words in ascending order.
    """
    words, at = np.unique(before, return_inverse=True)
    keys, counts = np.unique(at.astype(np.uint64) << np.uint64(32) | successor_key(tokens).astype(np.uint64), return_counts=True)
    starts = np.searchsorted(keys, np.arange(len(words) + 1, dtype=np.uint64) << np.uint64(32))
    part = ((words.view(np.uint64) ^ np.uint64(1 << 63)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    held, first = np.unique(part, return_index=True)
    rows = []
    for number, low, high in zip(held, first, [*first[1:], len(words)]):
        pairs = slice(starts[low], starts[high])
        rows.append((int(number), words[low:high].tobytes(), keys[pairs].astype(np.uint32).tobytes(),
                     counts[pairs].astype(np.uint32).tobytes(), np.diff(starts[low:high + 1]).astype(np.uint32).tobytes()))
    return pd.DataFrame(rows, columns=["part", "words", "successors", "counts", "pairs"])


def build_trie(rows: pd.DataFrame, least_count: int = 1) -> Trie:
    """One trie file from the packed pairs of its words; pairs seen less than least_count times are left out."""
    every, successors, counts, pairs = (np.frombuffer(b"".join(rows[name]), dtype=kind) for name, kind in
                                        (("words", np.int64), ("successors", np.uint32), ("counts", np.uint32), ("pairs", np.uint32)))
    words, at = np.unique(every, return_inverse=True)
    keys = np.repeat(at.astype(np.uint64) << np.uint64(32), pairs) | successors
    order = np.argsort(keys, kind="stable")
    keys, first = np.unique(keys[order], return_index=True)
    count = np.add.reduceat(counts[order].astype(np.int64), first)
    starts = np.arange(len(words) + 1, dtype=np.uint64) << np.uint64(32)
    total = np.diff(np.append(0, np.cumsum(count))[np.searchsorted(keys, starts)])
    keys, count = keys[count >= least_count], count[count >= least_count]
    pointers = np.searchsorted(keys, starts)
    followed = np.diff(np.append(0, np.cumsum(count))[pointers])
    times = np.round(np.log10(count) / STEP).astype(np.uint16)
    return Trie(words, total, followed, Monotone.of(pointers), keys.astype(np.uint32), times)


@dataclass(frozen=True)
class LanguageModel:
    """The trie's files (paths, or names of files that executors fetched), totals over the training tokens and what
    is taken off the count of each pair."""

    files: list[str]
    tokens: int
    distinct: int
    discount: float


def fit_language_model(docs: DataFrame, text: str = "text", least_count: int = 1, discount: float | None = None) -> LanguageModel:
    """Count all words and word pairs of the texts and lay them out as a trie.

    Every word is kept, and every pair seen at least `least_count` times; rarer
    ones are left to the second word's own probability. `discount` is taken off
    the count of each pair. By default it follows from how many pairs were seen
    once and twice, as n1 / (n1 + 2 n2): the more pairs are seen only once, the
    less a single sighting says. One pair added to each keeps it between 0 and 1.
    """
    spark, bodies = docs.sparkSession, docs.select(utf8(text).alias("body"))
    parts = max(FEWEST_FILES, (bodies.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // FILE_TEXT)

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A text's words follow one another up to its end and from there to the start, so each
        # word comes first in as many pairs as it occurs, and pairs alone give its count.
        for batch in batches:
            for _, tokens, before in token_blocks(batch["body"]):
                yield pack_pairs(before, tokens, parts)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [batch for batch in batches if len(batch)]
        if rows:
            yield pd.DataFrame({"body": [build_trie(pd.concat(rows), least_count).to_bytes()]})

    # A text file takes the bytes as they are, on any file system that Spark writes to; each task writes one.
    folder = new_output_dir(spark, "trie")
    (bodies.mapInPandas(count_pairs, PACKED).repartitionById(parts, "part")
     .mapInPandas(build, "body binary").select(F.col("body").cast("string")).write.text(folder))
    found = (spark.read.format("binaryFile").load(folder).where("length > 0")
             .select("path", F.substring("content", 1, HEADER_BYTES).alias("header")).collect())
    tokens, distinct, once, twice = (int(n) for n in sum(
        (np.frombuffer(r["header"], dtype=np.int64)[8:] for r in found), np.zeros(4, dtype=np.int64)))
    if discount is None:
        discount = (once + 1) / (once + 1 + 2 * (twice + 1))
    return LanguageModel([_offered(spark, r["path"]) for r in found], tokens, distinct, discount)


def _offered(spark: SparkSession, path: str) -> str:
    """The path of a file in the shared folder where workers can open it, else the name under which executors fetch it."""
    if path.startswith("file:"):
        return unquote(urlsplit(path).path)
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


def token_probabilities(tokens: np.ndarray, before: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training count, own probability and probability after the token before it, of each token."""
    words, at = np.unique(np.concatenate([tokens, before]), return_inverse=True)
    counts, kept = np.zeros(len(words), np.int64), np.zeros(len(words))
    token, context = at[:len(tokens)], at[len(tokens):]
    order = np.argsort(context, kind="stable")
    contexts, keys, times = context[order], successor_key(tokens[order]), np.zeros(len(tokens))
    for name in model.files:
        trie = Trie.mapped(name if name.startswith("/") else SparkFiles.get(name))
        low, high = np.searchsorted(words, trie.words[0]), np.searchsorted(words, trie.words[-1], side="right")
        if low == high:
            continue
        place, there = trie.find(words[low:high])
        known = place[there]
        counts[low:high][there] = trie.counts[known]
        kept[low:high][there] = trie.followed[known] - model.discount * (trie.pointers[known + 1] - trie.pointers[known])
        start, end = np.searchsorted(contexts, (low, high))
        found = np.flatnonzero(there[contexts[start:end] - low]) + start
        times[order[found]] = trie.times_after(place[contexts[found] - low], keys[found])
    alone = (counts[token] + ADDED) / (model.tokens + ADDED * (model.distinct + 1))
    seen = np.maximum(counts, 1)
    shares = np.where(times > 0, times - model.discount, 0.0) / seen[context]
    return counts[token], alone, shares + (1 - kept / seen)[context] * alone


def score_texts(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text.

    Returns key, n_tokens (words and the end), n_known (those seen in
    training), train_tokens, base_score (each token by itself) and score
    (each token after the one before it). A null text counts as empty.
    """

    @F.pandas_udf("n_tokens bigint, n_known bigint, base_score double, score double")
    def scores(texts: pd.Series) -> pd.DataFrame:
        sums = np.zeros((4, len(texts)))
        for rows, tokens, before in token_blocks(texts):
            counts, alone, after = token_probabilities(tokens, before, model)
            for total, weights in zip(sums, (None, counts > 0, np.log10(alone), np.log10(after))):
                total += np.bincount(rows, weights, minlength=len(texts))
        return pd.DataFrame({"n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64),
                             "base_score": sums[2], "score": sums[3]})

    return (docs.select(key, scores(utf8(text)).alias("found"))
            .select(key, "found.n_tokens", "found.n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                    "found.base_score", "found.score"))
