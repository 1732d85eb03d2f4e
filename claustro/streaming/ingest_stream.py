"""Continuous ingest of submissions arriving as files.

Each micro-batch is classified exactly as the batch ingest classifies a
table: against the stored tables as they were at the start plus the records
created by earlier batches, so a university-year created in batch 3 makes a
later submission for it a duplicate. A submission whose sequence number
already has an outcome in an earlier batch is skipped, so a row delivered
twice yields one outcome. New ids go on after those of earlier batches, so
they equal the batch ingest's where submissions arrive in order.

Uniqueness of a university-year never expires, so no watermark state is
used; the stored keys are checked in foreachBatch instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from claustro import schemas
from claustro.operators import documents
from claustro.plans.ingest import run_ingest
from claustro.sources import sinks
from claustro.streaming.batches import BATCH, batch_path, read_batches, stream_files

OUTCOMES = StructType([
    StructField("submission_seq", LongType()),
    StructField("status", StringType()),
    StructField("rei_id", LongType()),
])


def start_ingest_stream(spark: SparkSession, source: str, tables: dict[str, DataFrame], out_root: str,
                        checkpoint: str, max_files_per_trigger: int = 1,
                        now: dt.datetime | None = None, available_now: bool = True,
                        batch_bytes: int | None = None) -> StreamingQuery:
    """Start the stream over Parquet files of submissions under `source`.

    Outcomes and created rows go to out_root/<table>/batch_id=<n>/; progress is
    kept in `checkpoint`, from which a restarted query resumes.
    """
    now = now or dt.datetime.now().replace(microsecond=0)
    stream = stream_files(spark, source, schemas.SUBMISSIONS, max_files_per_trigger, batch_bytes)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        done = read_batches(session, out_root, "outcomes", OUTCOMES, before=batch_id)
        docs = documents.parse_submission_documents(batch)
        docs = docs.join(done.select(F.col("submission_seq").alias("seq")), "seq", "left_anti")
        current = sinks.union_tables(tables, stream_tables(session, out_root, before=batch_id))
        run_ingest(session, docs, current, out_root, now, mode="overwrite",
                   path_of=lambda name: batch_path(out_root, name, batch_id))

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    """All outcomes written so far, one row per submission."""
    return read_batches(spark, out_root, "outcomes", OUTCOMES).drop(BATCH)


def stream_tables(spark: SparkSession, out_root: str, before: int | None = None) -> dict[str, DataFrame]:
    """The rows the stream has appended to each record table so far, or before a batch."""
    out = {}
    for name in ("annual_records", "research_units", "research_projects"):
        declared = schemas.STORED_TABLES[name]
        with_year = declared if name == "annual_records" else StructType(
            declared.fields + [StructField(sinks.YEAR, IntegerType())]
        )
        out[name] = read_batches(spark, out_root, name, with_year, before).select(*declared.fieldNames())
    return out
