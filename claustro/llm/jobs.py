"""The corpus operations as jobs over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.llm import (decontamination, html, language, mixing, nearest, ngrams, quality, simhash, toxicity, urls, vector_groups,
                          whitening)
from claustro.llm.common import fold, table


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    learn = labels.where(fold("doc_id", 5) != 0)
    features = toxicity.with_features(docs, toxicity.fit_lexicon(docs, learn))
    model = toxicity.fit_toxicity(features.join(learn.select("doc_id", "toxic"), "doc_id"), frozenset())
    return model.with_score(features, "features", "score").select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    statistics = quality.with_statistics(docs)
    learn = labels.where(fold("doc_id", 4) != 2).select("doc_id", "quality")
    model = quality.fit_quality(statistics.join(learn, "doc_id"))
    return (statistics.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                              model.score(F.col("statistics")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def find_benchmark_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return decontamination.find_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document, with sources weighted 5, 2, 1 in turn."""
    return mixing.mix_sources(table(spark, folder, "documents"), weights=(5, 2, 1), most_repeats=3)


def score_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from nine tenths of them."""
    docs = table(spark, folder, "documents")
    scored = ngrams.score_texts(docs, ngrams.fit_language_model(docs.where(fold("doc_id", 10) != 0)))
    return scored.withColumn("held_out", fold("doc_id", 10) == 0)


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one, by inner product of whole-number components."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = table(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    found = nearest.best_products(vectors, F.col("vec_id") % 100 == 0, k=10)
    return found.withColumn("score", F.col("score").cast("bigint"))


def predict_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = table(spark, folder, "documents")
    model = language.fit_languages(docs.where(fold("doc_id", 3) != 1))
    return language.predict_language(docs, model).withColumn("held_out", fold("doc_id", 3) == 1)


def extract_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html.extract_pages(table(spark, folder, "pages"))


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page, by four rules."""
    rules = [urls.Rule("block", "net"), urls.Rule("allow", "example.net", "/en/"),
             urls.Rule("block", "example.com", "/de/"), urls.Rule("allow", "org", "/fr/")]
    return urls.judge_urls(table(spark, folder, "pages"), rules)


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that are linked by a cosine of 0.93 or more, and the one kept of each."""
    return vector_groups.near_duplicate_vectors(table(spark, folder, "embeddings"), min_cosine=0.93)


def whiten_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's four leading whitened components, fitted on the distinct vectors of whole-number entries.

    deviation is the squared distance from the mean times n squared, exact; null if it exceeds a bigint.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = table(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    fitted = whitening.fit_whitening(rows.select("vector").distinct(), components=4)
    sums = F.array(*(F.lit(int(s)) for s in fitted.sums)).cast("array<bigint>")

    def added(of: Column) -> Column:
        return F.aggregate(of, F.lit(0).cast("bigint"), lambda total, x: total + x).cast("decimal(38,0)")

    n = F.lit(fitted.n).cast("decimal(19,0)")
    squares, products = F.transform("vector", lambda x: x * x), F.zip_with("vector", sums, lambda x, s: F.coalesce(x * s, F.lit(0)))
    constant = F.lit(str(sum(int(s) ** 2 for s in fitted.sums))).cast("decimal(38,0)")
    deviation = n * n * added(squares) - 2 * n * added(products) + constant
    explained = F.array(*(F.lit(float(x)) for x in fitted.explained)).cast("array<double>")
    return (rows.select("vec_id", deviation.try_cast("bigint").alias("deviation"), F.posexplode(fitted.whiten(F.col("vector"))))
            .select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"), "deviation",
                    F.col("col").alias("whitened"), F.get(explained, F.col("pos")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))
