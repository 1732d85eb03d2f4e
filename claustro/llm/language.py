"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts up to three symbols long. A symbol
unseen after the longest context is coded by an escape to the next shorter
one. With frozen counts, the code length of a symbol depends only on itself
and its context, so all lengths are worked out once per language; a text's
code length is a sum of lookups, and the language that codes it shortest wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claustro.llm.common import stored, utf8

ORDER = 3
# Symbols: small letters, one for all other ASCII bytes, one for rare bytes,
# and the most frequent bytes of wider characters.
SYMBOLS = 40
BYTES_AT_ONCE = 1 << 20
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def alphabet(frequencies: np.ndarray) -> np.ndarray:
    """Symbol of every byte, from how often each byte is in the training texts."""
    symbols = np.zeros(256, dtype=np.int32)
    symbols[:128] = 1
    symbols[97:123] = np.arange(2, 28)
    wide = [b for b in np.argsort(-frequencies[128:], kind="stable") + 128 if frequencies[b]]
    symbols[wide[:SYMBOLS - 28]] = np.arange(28, 28 + len(wide[:SYMBOLS - 28]))
    return symbols


def context_codes(text: bytes, symbols: np.ndarray) -> np.ndarray:
    """Each symbol of a text with the three before it, as one number; runs of non-letters count once."""
    found = symbols[np.frombuffer(text.lower(), np.uint8)]
    found = np.concatenate([np.ones(ORDER, found.dtype), found])
    found = np.concatenate([found[:ORDER], found[ORDER:][(found[ORDER:] != 1) | (found[ORDER - 1:-1] != 1)]])
    codes = found[:-ORDER].copy()
    for k in range(1, ORDER + 1):
        codes = codes * SYMBOLS + found[k:len(found) - ORDER + k]
    return codes


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of every symbol after every context of ORDER symbols, escapes included.

    A context seen n times with d different symbols gives a symbol seen c
    times the probability c / (n + d) and an escape d / (n + d). Below the
    empty context all symbols are equally likely.
    """
    bits = np.full(SYMBOLS, np.log2(SYMBOLS))
    counts = counts.reshape((SYMBOLS,) * (ORDER + 1)).astype(np.float64)
    for order in range(ORDER + 1):
        seen = counts.sum(axis=tuple(range(ORDER - order)))
        total, kinds = seen.sum(axis=-1, keepdims=True), (seen > 0).sum(axis=-1, keepdims=True)
        escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0.0)
        bits = np.where(seen > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(seen, 1)), escape + bits)
    return bits.reshape(-1)


def fit_languages(docs: DataFrame, lang: str = "lang", key: str = "doc_id", text: str = "text",
                  rows_per_language: int = 5_000) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, byte symbols and code lengths, learned from about `rows_per_language` texts of each.

    Rows without a language or text are left out.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    shares = known.groupBy(F.col(lang).alias("language")).agg((F.lit(float(rows_per_language)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    sample = stored(known.select(F.col(lang).alias("language"), draw.alias("draw"), utf8(text).alias("body"))
                    .join(F.broadcast(shares), "language").where("draw < share").select("language", "body"), "language-sample")

    def bytes_seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = sum((np.bincount(np.frombuffer(x, np.uint8), minlength=256) for x in batch["body"]), np.zeros(256, np.int64))
            yield pd.DataFrame({"code": np.arange(256), "n": seen})

    frequencies = np.zeros(256, dtype=np.int64)
    for code, n in sample.select("body").mapInPandas(bytes_seen, "code int, n bigint").groupBy("code").agg(F.sum("n")).collect():
        frequencies[code] = n
    symbols = alphabet(frequencies)

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, bodies in batch.groupby("language")["body"]:
                codes, n = np.unique(np.concatenate([context_codes(x, symbols) for x in bodies]), return_counts=True)
                yield pd.DataFrame({"language": language, "code": codes, "n": n})

    counted = (sample.mapInPandas(contexts, "language string, code int, n bigint")
               .groupBy("language", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["language"].unique())
    tables = np.zeros((SYMBOLS ** (ORDER + 1), len(languages)), dtype=np.float16)
    for k, language in enumerate(languages):
        own = counted[counted["language"] == language]
        tables[:, k] = code_lengths(np.bincount(own["code"], own["n"], minlength=len(tables)))
    return languages, symbols, tables


def text_bits(text: bytes, symbols: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Code length of a text in every language."""
    bits = np.zeros(tables.shape[1])
    for at in range(0, len(text), BYTES_AT_ONCE):
        bits += tables[context_codes(text[at:at + BYTES_AT_ONCE], symbols)].sum(axis=0, dtype=np.float64)
    return bits


def predict_language(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Key, lang_pred and score (its probability among the learned languages) of every document.

    A null text, one without a letter, and every text where no language was
    learned get `und` and score 0. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        languages, symbols, tables = shared.value
        found = []
        for text in texts:
            if not languages or text is None or not _LETTER.search(text.decode("utf-8", "replace")):
                found.append((UNKNOWN, 0.0))
                continue
            bits = text_bits(text, symbols, tables)
            best = int(bits.argmin())
            found.append((languages[best], float(1 / np.exp2(-np.minimum(bits - bits[best], 1000)).sum())))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return docs.select(key, predicted(utf8(text)).alias("found")).select(key, "found.*")
