"""Substring search over the research units, for many logged searches at once.

Comparing every search with every unit would be a cross product whose size
is searches x units. Instead the texts are cut into the substrings that some
search could equal, and these are looked up:

* unit texts (acronym, name, fields, area joined by single spaces, lower
  case) are grouped, so a repeated text is matched once and weighted by its
  number of units;
* a query of at most 3 characters is looked up among the text's distinct
  substrings of 1, 2 and 3 characters;
* for a longer query, what matters is where a text holds the first 3
  characters of some query. At each such place one substring is cut for every
  length that queries with this beginning have, and looked up.

Each text is read once for all searches, and the rows made from it depend on
its length and on the lengths of the queries, not on how many queries there
are. Queries of more than 64 characters are looked up by their first 64 and
then compared in full. Every step is an equi-join or a map-side-combined
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claustro.functions.expr import unicode_trim
from claustro.session import stored

GRAM = 3
WINDOW = 64


def unit_texts(units: DataFrame, records: DataFrame, universities: DataFrame) -> DataFrame:
    """Distinct searchable texts with the number of units carrying each.

    Only units whose record and university exist are searchable.
    """
    rec = records.select("rei_id", "rei_cat_id")
    cat = universities.select("cat_id", "cat_siglas")
    joined = (
        units.select("uni_rei_id", "uni_nombre", "uni_campos_conocimiento", "uni_area_cobertura")
        .join(rec, F.col("uni_rei_id") == F.col("rei_id"), "inner")
        .join(cat, F.col("rei_cat_id") == F.col("cat_id"), "inner")
    )
    text = F.lower(
        F.concat_ws(
            " ",
            *[F.coalesce(F.col(c), F.lit("")) for c in
              ("cat_siglas", "uni_nombre", "uni_campos_conocimiento", "uni_area_cobertura")]
        )
    )
    return joined.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("n_units"))


def _grams(col, k: int):
    """Distinct substrings of exactly k characters.

    One regular expression with a lookahead yields every overlapping k-gram
    in a single pass in the JVM, instead of one lambda call per position.
    """
    return F.array_distinct(F.regexp_extract_all(col, F.lit(f"(?s)(?=(.{{{k}}}))"), F.lit(1)))


def _long_matches(long: DataFrame, texts: DataFrame) -> DataFrame:
    """(q, text_id, n_units) for every query of more than 3 characters and text that holds it."""
    asked = long.select("q", F.substring("q", 1, GRAM).alias("start"), F.least(F.length("q"), F.lit(WINDOW)).alias("length"))
    # Stored, so that their size is known and few of them spare the windows a shuffle.
    lengths = stored(asked.groupBy("start").agg(F.collect_set("length").alias("lengths")), "search-lengths")
    windows = texts.select("text_id", "n_units", F.explode(
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{GRAM},{WINDOW}}}))"), F.lit(1))).alias("window"))
    # A window near the end of its text can be shorter than a query; then what is cut is no match.
    cut = (windows.withColumn("start", F.substring("window", 1, GRAM)).join(lengths, "start")
           .select("text_id", "n_units", F.explode("lengths").alias("length"), "window")
           .select("text_id", "n_units", F.expr("substring(window, 1, length)").alias("head")))
    found = stored(cut.join(asked.select("q", F.substring("q", 1, WINDOW).alias("head")), "head")
                   .select("q", "text_id", "n_units").distinct(), "search-matches")
    compared = (found.where(F.length("q") > WINDOW).join(texts.select("text_id", "text"), "text_id")
                .where(F.contains("text", "q")).select("q", "text_id", "n_units"))
    return found.where(F.length("q") <= WINDOW).unionByName(compared)


def search_counts(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """(q, n_matches) for each distinct normalised query q (null for blank) that matches something."""
    total = texts.agg(F.sum("n_units").cast("bigint").alias("n_matches")).scalar()
    blank = queries.where(F.col("q").isNull()).select("q", total.alias("n_matches"))
    pieces = F.concat(*(_grams(F.col("text"), k) for k in range(1, GRAM + 1)))
    short = queries.where(F.length("q") <= GRAM)
    short_matches = texts.select("n_units", F.explode(pieces).alias("q")).join(short, "q", "left_semi")
    matches = short_matches.select("q", "n_units").unionByName(
        _long_matches(queries.where(F.length("q") > GRAM), texts).select("q", "n_units"))
    return blank.unionByName(matches.groupBy("q").agg(F.sum("n_units").cast("bigint").alias("n_matches")))


def normalise_query(col):
    """Trimmed (Unicode spaces too) and lower-cased; blank or null becomes null."""
    q = F.lower(unicode_trim(col))
    return F.when(F.length(q) > 0, q)


def search_units(searches: DataFrame, units: DataFrame, records: DataFrame,
                 universities: DataFrame) -> DataFrame:
    """Per distinct search_id, the number of searchable units matching its text."""
    s = searches.dropDuplicates(["search_id"]).select("search_id", normalise_query(F.col("query_text")).alias("q"))
    # Stored with their numbers: several steps read the texts and must see the same ones. Each text becomes
    # many rows there, so even few texts are spread over all tasks.
    tasks = int(searches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = unit_texts(units, records, universities).repartition(tasks, F.xxhash64("text"))
    texts = stored(texts.withColumn("text_id", F.monotonically_increasing_id()), "unit-texts")
    counts = search_counts(stored(s.select("q").distinct(), "searches"), texts)
    return s.join(counts, s["q"].eqNullSafe(counts["q"]), "left").select(
        "search_id", F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint").alias("n_matches")
    )


def units_matching(units: DataFrame, records: DataFrame, universities: DataFrame, query: str | None) -> DataFrame:
    """The searchable units whose text contains one typed query, as the unit
    table's search box filters them; a blank query keeps every unit.

    One query needs no index: it is a filter on the joined unit text.
    """
    rec = records.select("rei_id", "rei_cat_id")
    cat = universities.select("cat_id", "cat_siglas")
    joined = (
        units.join(rec, F.col("uni_rei_id") == F.col("rei_id"), "inner")
        .join(cat, F.col("rei_cat_id") == F.col("cat_id"), "inner")
    )
    text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in
                                      ("cat_siglas", "uni_nombre", "uni_campos_conocimiento", "uni_area_cobertura")]))
    q = normalise_query(F.lit(query).cast("string"))
    return joined.where(q.isNull() | (F.instr(text, q) > 0)).select(
        F.col("cat_siglas").alias("label"), *[c for c in units.columns]
    )
