"""From raw documents to a training mix, in stages.

Each stage is a function (spark, docs, folder) -> DataFrame. It works on all
documents that the stage before it kept; models and benchmark items come from
the tables of the folder. All stages but the last return the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.llm import decontamination, mixing, quality, simhash, toxicity
from claustro.llm.common import numbered, sized, stored, table, without


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    statistics = quality.with_statistics(docs.join(sized(labels.select("doc_id")), "doc_id", "left_semi"))
    return quality.drop_low_quality(docs, quality.fit_quality(statistics.join(labels, "doc_id")))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    labels = toxicity.bounded_sample(table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id", 20_000)
    lexicon = toxicity.fit_lexicon(docs, labels)
    features = toxicity.with_features(docs.join(sized(labels.select("doc_id")), "doc_id", "left_semi"), lexicon)
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(features.join(labels, "doc_id"), lexicon))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    rows = numbered(docs)
    found = simhash.near_duplicates(rows.select("row", "document.text"), shingle_words=3, max_distance=2, key="row")
    return without(rows, stored(found.where("row != component_id").select("row"), "near-duplicates"), "row").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, each with its number of copies and the figures behind it.

    A figure whose name the documents have already gets `mix_` before its own.
    """
    rows = numbered(docs)
    mix = mixing.mix_sources(rows.select("row", "document.doc_id", "document.text", "document.source"), weights=(5, 2, 1),
                             most_repeats=3, row="row")
    mix = stored(mix.where("copies > 0"), "mix")
    names = {}
    for figure in mix.columns[1:]:
        names[figure] = figure
        while names[figure] in docs.columns:
            names[figure] = f"mix_{names[figure]}"
    return rows.join(sized(mix), "row").select("document.*", *(F.col(figure).alias(name) for figure, name in names.items()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents of a folder, storing the result of each."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
