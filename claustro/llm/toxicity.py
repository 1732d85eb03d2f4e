"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claustro.llm.common import stored, utf8

# Common insults, in lower case; fit_lexicon adds what the labelled texts show.
INSULTS = frozenset("""
asshole bastard bitch clown coward creep crybaby cunt degenerate dimwit disgusting dumb dumbass dumbest fool
freak fuck fucker fucking halfwit idiot idiotic idiots imbecile jerk liar loser losers lowlife maggot moron
moronic morons parasite pathetic pig prick scum scumbag sicko slut stupid trash twat vermin whore worthless
abruti connard connasse crétin débile enculé imbécile salope
arschloch dummkopf drecksack hurensohn idioten missgeburt schlampe trottel vollidiot wichser
cabrón estúpida estúpido gilipollas idiota imbécil pendejo puta zorra
""".split())
# Words that address the reader, in lower case.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vos".split())
# Characters written for letters to hide a word.
LOOKALIKES = (b"@4310$5!7", b"aaeiossit")
NEAR_WORDS = 5
# Shortest and longest word beginning that is learned, in letters.
HEAD, LONGEST_HEAD = 4, 8
FEATURES = ("listed_share", "listed_count", "learned_share", "learned_count", "hidden_share", "addressed_share",
            "capitals", "exclaims", "symbols")

_ASCII_OTHER = bytes(c for c in range(128) if not (65 <= c <= 90 or 97 <= c <= 122))
_LETTERS = bytes.maketrans(_ASCII_OTHER, b" " * len(_ASCII_OTHER))
_DISGUISED = bytes.maketrans(*LOOKALIKES)
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = bytes(c for c in range(33, 127) if chr(c) in "#$%&*@^~<>|=+_{}[]\\")


class Lexicon:
    """Whole words and word beginnings (of HEAD letters or more) that count as insults."""

    def __init__(self, listed: frozenset[str], learned: frozenset[str]):
        self.listed = frozenset(w.encode() for w in listed)
        self.learned = tuple(sorted(w.encode() for w in learned))
        self.heads = frozenset(w[:HEAD] for w in (*self.listed, *self.learned))

    def hits(self, words: list[bytes]) -> tuple[list[int], list[int]]:
        """Places of listed words, and of other words with a learned beginning."""
        heads = self.heads
        likely = [i for i, w in enumerate(words) if w[:HEAD] in heads]
        listed = [i for i in likely if words[i] in self.listed]
        return listed, [i for i in likely if words[i] not in self.listed and words[i].startswith(self.learned)]


def text_features(text: bytes | None, lexicon: Lexicon) -> list[float]:
    """Dense features of one text, in the order of FEATURES; all 0 for an empty one.

    Words are runs of letters in lower case. A hidden insult appears only
    after look-alike characters are read as letters ("1d10t"). An insult
    counts as addressed when a second-person word stands within NEAR_WORDS.
    """
    text = text or b""
    lowered = text.decode("utf-8", "replace").lower().encode()
    words = lowered.translate(_LETTERS).split()
    total = len(words) + 10
    listed, learned = lexicon.hits(words)
    hits = listed + learned
    near = sum(not SECOND_BYTES.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    disguised = lexicon.hits(lowered.translate(_DISGUISED).translate(_LETTERS).split())
    hidden = max(0, sum(map(len, disguised)) - len(hits))
    count = lambda chars: len(text) - len(text.translate(None, chars))
    return [len(listed) / total, float(np.log1p(len(listed))), len(learned) / total, float(np.log1p(len(learned))),
            hidden / total, near / (len(hits) + 1), count(_CAPITALS) / (len(text) + 50), count(b"!?") / (len(text) + 50),
            count(_SYMBOLS) / (len(text) + 50)]


SECOND_BYTES = frozenset(w.encode() for w in SECOND_PERSON)


def features_of(text: Column | str, lexicon: frozenset[str]) -> Column:
    """text_features of a text column, with a learned lexicon beside the fixed one."""
    insults = Lexicon(INSULTS, lexicon)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(x, insults) for x in texts], dtype="object")

    return features(utf8(text))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About `most` rows at random, the same on every run, or all if there are fewer."""
    share = most / max(most, rows.count())
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else rows


def fit_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
                rows: int = 5_000, least_share: float = 0.03, ratio: float = 8.0, most: int = 1_000) -> frozenset[str]:
    """Word beginnings that mark toxic texts, learned from a bounded sample of about `rows` labelled documents.

    A beginning is taken if at least `least_share` of the toxic texts have
    it, `ratio` times as often as other texts do; at most `most`, the most
    telling first. Equal texts count once.
    """
    sample = bounded_sample(labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("mark")), key, rows)
    texts = (docs.select(key, F.lower(text).alias("body")).join(F.broadcast(sample), key)
             .groupBy(F.xxhash64("body").alias("text_hash"), F.length("body").alias("size"))
             .agg(F.max("mark").alias("mark"), F.first("body").alias("body")))
    words = F.filter(F.array_distinct(F.split("body", r"[^\p{L}]+")), lambda w: F.length(w) >= HEAD)
    heads = F.flatten(F.transform(words, lambda w: F.transform(F.sequence(F.lit(HEAD), F.least(F.length(w), F.lit(LONGEST_HEAD))),
                                                               lambda n: F.substr(w, F.lit(1), n))))
    seen = stored(texts.select("mark", F.array_distinct(heads).alias("heads")), "lexicon-sample")
    totals = {r[0]: r[1] for r in seen.groupBy("mark").count().collect()}
    toxic, other = F.sum("mark"), F.sum(1 - F.col("mark"))
    odds = (toxic + 0.5) / (totals.get(1, 0) + 1) / ((other + 0.5) / (totals.get(0, 0) + 1))
    found = (seen.select("mark", F.explode("heads").alias("head")).groupBy("head").agg(toxic.alias("n"), odds.alias("odds"))
             .where((F.col("odds") >= ratio) & (F.col("n") >= max(5, least_share * totals.get(1, 0))))
             .orderBy(F.desc("odds"), "head").limit(most))
    return frozenset(r["head"] for r in found.select("head").collect())


@dataclass(frozen=True)
class ToxicityModel:
    """Trees and their calibration; without trees, the same score for every text."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0

    def with_score(self, rows: DataFrame, features: Column | str, name: str) -> DataFrame:
        """The rows with the probability of label 1 in column `name`."""
        if self.trees is None:
            return rows.withColumn(name, F.lit(self.constant))
        scored = self.trees.transform(rows.withColumn("toxicity_features", array_to_vector(features)))
        scored = scored.withColumn("toxicity_margin", vector_to_array("toxicity_raw")[1])
        scored = self.calibration.transform(scored)
        bounded = F.least(F.greatest(F.col("toxicity_calibrated"), F.lit(0.0)), F.lit(1.0))
        return scored.select(*(F.col(f"`{c}`") for c in rows.columns if c != name), bounded.alias(name))


def fit_toxicity(labelled: DataFrame, lexicon: frozenset[str], label: str = "toxic", key: str = "doc_id",
                 rows: int = 20_000, trees: int = 12, depth: int = 3) -> ToxicityModel:
    """Fit trees and calibration to a table of key, `features` and a 0/1 label.

    Learns from a bounded sample of about `rows` labelled rows: four fifths
    for the trees, one fifth, which the trees never see, for the calibration.
    If a part lacks one of the labels, every text scores the share of label 1.
    """
    sample = bounded_sample(labelled.where(F.col(label).isin(0, 1)), key, rows)
    sample = stored(sample.select(array_to_vector("features").alias("toxicity_features"), F.col(label).cast("double").alias("mark"),
                                  (F.pmod(F.xxhash64(F.lit("part"), F.col(key)), F.lit(5)) == 0).alias("calibrates"))
                    .coalesce(4), "toxicity-sample")
    counts = {(r[0], r[1]): r[2] for r in sample.groupBy("calibrates", "mark").count().collect()}
    if len(counts) < 4:
        toxic, total = sum(n for (_, mark), n in counts.items() if mark), sum(counts.values())
        return ToxicityModel(lexicon, None, None, toxic / total if total else 0.0)
    learner = GBTClassifier(featuresCol="toxicity_features", labelCol="mark", predictionCol="toxicity_class",
                            maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7)
    learner.setRawPredictionCol("toxicity_raw").setProbabilityCol("toxicity_probability")
    model = learner.fit(sample.where("NOT calibrates"))
    margins = model.transform(sample.where("calibrates")).withColumn("toxicity_margin", vector_to_array("toxicity_raw")[1])
    calibration = IsotonicRegression(featuresCol="toxicity_margin", labelCol="mark",
                                     predictionCol="toxicity_calibrated").fit(margins.select("toxicity_margin", "mark"))
    return ToxicityModel(lexicon, model, calibration)


def with_features(docs: DataFrame, lexicon: frozenset[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and features of every document, stored: a narrow table for fitting and scoring."""
    return stored(docs.select(key, features_of(text, lexicon).alias("features")), "toxicity-features")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """Documents the model scores below the threshold, in one pass over their texts; all columns stay as they are."""
    rows = docs.select(F.struct("*").alias("document"))
    scored = model.with_score(rows, features_of(f"document.{text}", model.lexicon), "toxicity_score")
    return scored.where(F.col("toxicity_score") < threshold).select("document.*")
