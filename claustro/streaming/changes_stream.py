"""Continuous merge of the record change feed.

Changes may arrive in any order, late ones included. The merge keeps, as
state, the winning change per record and column (latest changed_at, then
highest change_id) among the valid changes seen so far; because "winner" is
an order-free maximum, merging a late change can never overwrite a newer
one, and a repeated change changes nothing. Each batch reads the state that
the batch before it left, and writes the new state and the updated rows of the
records it touched under its own batch folder. What a batch reads grows with
the records that have changed, not with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claustro import schemas
from claustro.operators import maintain
from claustro.streaming.batches import BATCH, batch_path, read_batches, read_last_batch, stream_files


def _winners(valid: DataFrame) -> DataFrame:
    """One row per (rei_id, column_name): the winning change."""
    order = F.struct("changed_at", "change_id")
    best = valid.groupBy("rei_id", "column_name").agg(
        F.max_by(F.struct("change_id", "changed_at", "new_value", "reason", "typed"), order).alias("w")
    )
    return best.select("rei_id", "column_name", "w.change_id", "w.changed_at", "w.new_value", "w.reason", "w.typed")


def start_changes_stream(spark: SparkSession, source: str, records: DataFrame, out_root: str,
                         checkpoint: str, max_files_per_trigger: int = 1,
                         available_now: bool = True, batch_bytes: int | None = None) -> StreamingQuery:
    """Start the merge over Parquet files of record changes under `source`."""
    stream = stream_files(spark, source, schemas.RECORD_CHANGES, max_files_per_trigger, batch_bytes)
    state_schema = None

    def process(batch: DataFrame, batch_id: int) -> None:
        nonlocal state_schema
        session = batch.sparkSession
        classified = maintain.classify_changes(records, batch)
        valid = classified.where(F.col("reason").isNull())
        new = valid.select("rei_id", "column_name", "change_id", "changed_at", "new_value", "reason", "typed")
        state_schema = new.schema
        prior = read_last_batch(session, out_root, "state", state_schema, before=batch_id)
        state = _winners(prior.unionByName(new))
        state.write.mode("overwrite").parquet(batch_path(out_root, "state", batch_id))
        touched = new.select("rei_id").distinct()
        state_now = session.read.parquet(batch_path(out_root, "state", batch_id))
        upserts = maintain.merge_changes(records.join(touched, "rei_id", "left_semi"),
                                         maintain.latest_changes(state_now))
        upserts.write.mode("overwrite").parquet(batch_path(out_root, "annual_records", batch_id))
        classified.where(F.col("reason").isNotNull()).drop("typed").write.mode("overwrite").parquet(
            batch_path(out_root, "ignored_changes", batch_id)
        )

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def merged_records(spark: SparkSession, records: DataFrame, out_root: str) -> DataFrame:
    """The records table as of the last batch: each record's latest upsert, else as stored."""
    upserts = read_batches(spark, out_root, "annual_records", schemas.ANNUAL_RECORDS)
    latest = upserts.groupBy("rei_id").agg(F.max_by(F.struct(*schemas.ANNUAL_RECORDS.fieldNames()),
                                                    F.col(BATCH)).alias("r")).select("r.*")
    return records.join(latest.select("rei_id"), "rei_id", "left_anti").unionByName(latest)
