"""Helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.session import new_output_dir

# Rows of (id, few numbers) up to which a table is sent to every executor:
# about 100 MB as a hash table. Longer ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000
# Rows sent to a Python worker at once. Texts can be long, and a worker keeps the memory it once needed.
ROWS_AT_ONCE = 1_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder; from then on the session sends Python workers ROWS_AT_ONCE rows at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Later steps then survive lost executors without repeating the work, and
    the planner knows the size of what it joins.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(id_column: Column | str, folds: int) -> Column:
    """Fold of a row from 0 to folds - 1: the CRC-32 of its id as text."""
    ident = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(F.coalesce(ident.cast("string"), F.lit(""))) % folds


def utf8(column: Column | str) -> Column:
    """A text column as UTF-8 bytes, which Python workers take without decoding."""
    return (F.col(column) if isinstance(column, str) else column).cast("binary")


def sized(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows are few enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as one struct `document`, so that its columns clash with no others, and `row`, which names it.

    Ids can be null or repeat; a row's place in its file can't, and is the same
    whenever it is read. Rows that do not come straight from files are stored first.
    """
    def placed(rows: DataFrame) -> DataFrame:
        place = rows.metadataColumn("_metadata")
        return rows.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
                           F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("place")).alias("row"))

    try:
        return placed(docs)
    except AnalysisException:
        return placed(stored(docs, "documents"))


def without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not among the ids of a stored table; null keys stay."""
    return rows.join(sized(ids.select(key)), key, "left_anti").select(*rows.columns)
