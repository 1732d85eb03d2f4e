"""Per-batch output folders for foreachBatch sinks.

Output `name` of micro-batch N is written to <root>/<name>/batch_id=N/,
overwriting that folder when Spark retries the batch, so a retry never
duplicates rows and never sees its own earlier attempt. batch_id is a
partition column: reading <root>/<name> gives every batch, and "batches
before N" is a partition filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from claustro.sources import files

BATCH = "batch_id"


def stream_files(spark: SparkSession, source: str, schema: StructType, max_files: int, batch_bytes: int | None) -> DataFrame:
    """The Parquet files under `source` as a stream, in batches of about `batch_bytes` or else of `max_files` files.

    A batch costs many seconds however little it holds and looks up what came
    before it, so a backlog of many files is best taken by size.
    """
    limit = ("maxBytesPerTrigger", batch_bytes) if batch_bytes else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/{BATCH}={batch_id}"


def read_batches(spark: SparkSession, root: str, name: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """Rows of output `name` of every batch (or of batches before `before`),
    with the batch_id column."""
    full = StructType(schema.fields + [StructField(BATCH, LongType())])
    if not files.exists(spark, f"{root.rstrip('/')}/{name}"):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(f"{root.rstrip('/')}/{name}")
    if before is not None:
        df = df.where(F.col(BATCH) < F.lit(before))
    return df


def read_last_batch(spark: SparkSession, root: str, name: str, schema: StructType, before: int) -> DataFrame:
    """Rows of output `name` of the newest batch before `before` that wrote it; no other batch is read."""
    found = [int(folder.removeprefix(f"{BATCH}=")) for folder in files.names(spark, f"{root.rstrip('/')}/{name}")
             if folder.startswith(f"{BATCH}=")]
    earlier = [number for number in found if number < before]
    return (spark.read.schema(schema).parquet(batch_path(root, name, max(earlier))) if earlier
            else spark.createDataFrame([], schema))
