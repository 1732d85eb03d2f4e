"""Streaming jobs run to completion over the files present now.

Each starts its query with an available-now trigger, waits for it to finish
and returns the final result; the same functions with a processing-time
trigger keep running as files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claustro.session import new_output_dir
from claustro.sources.tables import read_stored, table_path
from claustro.streaming import changes_stream, ingest_stream

# These jobs catch up with all files that are there: one batch for each of them would cost more than the rows.
BATCH_BYTES = 4 * 2**30


def _source(folder: str, name: str) -> str:
    """The table's files as a stream source: a glob, so a table stored as a
    single file and one stored as a folder of files both work."""
    return table_path(folder, name) + "*"


def ingest_stream_job(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Stream the submissions of `folder` through the ingest; return all outcomes."""
    out_root = out_root or new_output_dir(spark, "ingest-stream")
    query = ingest_stream.start_ingest_stream(
        spark, _source(folder, "submissions"), read_stored(spark, folder), out_root,
        checkpoint=f"{out_root}/_checkpoint", batch_bytes=BATCH_BYTES,
    )
    query.awaitTermination()
    return ingest_stream.stream_outcomes(spark, out_root)


def apply_changes_stream_job(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Stream the change feed of `folder` into the records; return the merged table."""
    out_root = out_root or new_output_dir(spark, "changes-stream")
    records = read_stored(spark, folder)["annual_records"]
    query = changes_stream.start_changes_stream(
        spark, _source(folder, "record_changes"), records, out_root, checkpoint=f"{out_root}/_checkpoint",
        batch_bytes=BATCH_BYTES,
    )
    query.awaitTermination()
    return changes_stream.merged_records(spark, records, out_root)
