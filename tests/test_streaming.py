"""Streaming jobs agree with their batch versions, across batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claustro import schemas
from claustro.plans import ingest as ingest_jobs
from claustro.plans import streams
from claustro.sources.tables import read_input, read_stored
from claustro.streaming import ingest_stream
from tests.conftest import data_root


def _stage(rows: list[dict], schema: pa.Schema, folder: str, start: int, chunks: list[list[dict]]) -> None:
    for i, chunk in enumerate(chunks):
        pq.write_table(pa.Table.from_pylist(chunk, schema=schema), os.path.join(folder, f"part-{start + i:04d}.parquet"))


def test_ingest_stream_restart_equals_batch(spark):
    folder = os.path.join(data_root(), "sf0.01")
    table = pq.read_table(os.path.join(folder, "submissions.parquet"))
    rows = sorted(table.to_pylist(), key=lambda r: r["submission_seq"])
    n = len(rows)
    first = [rows[: n // 4], rows[n // 4: n // 2]]
    # The third file repeats some rows of the second: delivered twice, in two batches.
    second = [rows[n // 2: 3 * n // 4] + rows[n // 4: n // 4 + 5], rows[3 * n // 4:]]
    landing = tempfile.mkdtemp(prefix="landing-")
    out_root = tempfile.mkdtemp(prefix="stream-out-")
    checkpoint = os.path.join(out_root, "_checkpoint")
    tables = read_stored(spark, folder)

    _stage(rows, table.schema, landing, 0, first)
    ingest_stream.start_ingest_stream(spark, landing, tables, out_root, checkpoint).awaitTermination()
    _stage(rows, table.schema, landing, 2, second)
    ingest_stream.start_ingest_stream(spark, landing, tables, out_root, checkpoint).awaitTermination()

    streamed = ingest_stream.stream_outcomes(spark, out_root).collect()
    assert len(streamed) == len({r["submission_seq"] for r in rows})
    batch_out = tempfile.mkdtemp(prefix="batch-out-")
    batch = ingest_jobs.run_ingest(
        spark, ingest_jobs.documents.parse_submission_documents(read_input(spark, folder, "submissions")),
        tables, os.path.join(batch_out, "run"),
    ).collect()
    assert {tuple(r) for r in streamed} == {tuple(r) for r in batch}

    written = ingest_stream.stream_tables(spark, out_root)
    created = sum(1 for r in batch if r["status"] == "created")
    assert written["annual_records"].count() == created


def test_registered_stream_jobs_equal_batch(spark):
    from claustro.plans import ingest as ingest_plans
    from claustro.plans import maintenance, streams

    folder = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="stream-jobs-")
    streamed = {tuple(r) for r in streams.ingest_stream_job(spark, folder, out_root=os.path.join(out, "s")).collect()}
    batch = {tuple(r) for r in ingest_plans.ingest_submissions_job(spark, folder, out_root=os.path.join(out, "b")).collect()}
    assert streamed == batch
    merged = {tuple(r) for r in streams.apply_changes_stream_job(spark, folder, out_root=os.path.join(out, "c")).collect()}
    applied = {tuple(r) for r in maintenance.apply_record_changes_job(spark, folder, out_root=os.path.join(out, "a")).collect()}
    assert merged == applied


def test_a_batch_that_broke_off_after_writing_is_repeated(spark, monkeypatch):
    """The second batch fails once its rows are written; the restarted stream neither rejects nor repeats them."""
    folder = os.path.join(data_root(), "sf0.001")
    table = pq.read_table(os.path.join(folder, "submissions.parquet"))
    rows = sorted(table.to_pylist(), key=lambda r: r["submission_seq"])
    landing = tempfile.mkdtemp(prefix="landing-")
    out_root = tempfile.mkdtemp(prefix="stream-out-")
    tables = read_stored(spark, folder)
    half = len(rows) // 2
    _stage(rows, table.schema, landing, 0, [rows[:half], rows[half:]])
    calls = []
    run = ingest_stream.run_ingest

    def breaks_off(*args, **kwargs):
        found = run(*args, **kwargs)
        found.count()
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped before the batch was committed")
        return found

    monkeypatch.setattr(ingest_stream, "run_ingest", breaks_off)

    def start():
        return ingest_stream.start_ingest_stream(spark, landing, tables, out_root, os.path.join(out_root, "_checkpoint"))

    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    start().awaitTermination()
    assert len(calls) == 3
    streamed = [tuple(r) for r in ingest_stream.stream_outcomes(spark, out_root).collect()]
    batch = [tuple(r) for r in ingest_jobs.ingest_submissions_job(spark, folder, out_root=tempfile.mkdtemp(prefix="batch-out-")).collect()]
    assert sorted(streamed, key=str) == sorted(batch, key=str)
    created = {r[2] for r in batch if r[1] == "created"}
    assert sorted(r["rei_id"] for r in ingest_stream.stream_tables(spark, out_root)["annual_records"].collect()) == sorted(created)


def _in_many_files(source: str, name: str, target: str, parts: int = 3) -> None:
    """A copy of a folder's stored tables, with one other table cut into several files."""
    for stored in schemas.STORED_TABLES:
        os.symlink(os.path.join(source, f"{stored}.parquet"), os.path.join(target, f"{stored}.parquet"))
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    os.mkdir(os.path.join(target, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(target, f"{name}.parquet", f"part-{i}.parquet"))


def test_ingest_stream_takes_a_backlog_of_files_at_once(spark, sf0001, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    _in_many_files(sf0001, "submissions", str(folder))
    streamed = {tuple(r) for r in streams.ingest_stream_job(spark, str(folder), str(tmp_path / "out")).collect()}
    assert streamed == {tuple(r) for r in ingest_jobs.ingest_submissions_job(spark, sf0001, str(tmp_path / "batch")).collect()}
    assert len(list((tmp_path / "out" / "outcomes").glob("batch_id=*"))) == 1
