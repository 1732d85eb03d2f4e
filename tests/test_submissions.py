"""Parsing and classification of submissions against a brute-force statement."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from claustro.operators import documents
from claustro.sources.tables import read_input
from tests import brute_force
from tests.conftest import data_root


def _expected(folder):
    subs = pq.read_table(os.path.join(folder, "submissions.parquet")).to_pylist()
    cat = pq.read_table(os.path.join(folder, "universities.parquet")).to_pylist()
    recs = pq.read_table(os.path.join(folder, "annual_records.parquet")).to_pylist()
    catalog = {}
    for c in sorted(cat, key=lambda r: r["cat_id"]):
        catalog.setdefault(c["cat_siglas"], c["cat_id"])
    stored = {(r["rei_cat_id"], r["rei_anio"]) for r in recs}
    return brute_force.statuses([(s["submission_seq"], s["payload"]) for s in subs], catalog, stored), subs


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    subs = pq.read_table(os.path.join(folder, "submissions.parquet")).to_pylist()
    expected = {}
    for s in subs:
        doc = brute_force.parse(s["payload"])
        if doc is None:
            expected[s["submission_seq"]] = (True, None, None, None)
        else:
            expected[s["submission_seq"]] = (False, doc["siglas"], len(doc["units"]),
                                             len(doc["projects"]["externos"]) + len(doc["projects"]["internos"]))
    got = {
        r["submission_seq"]: (r["schema_error"], r["universidad_siglas"], r["n_unidades"],
                              None if r["n_externos"] is None else r["n_externos"] + r["n_internos"])
        for r in documents.parse_submissions(read_input(spark, folder, "submissions")).collect()
    }
    assert got == expected
