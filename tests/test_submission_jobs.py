"""Validation, flattening and defaults of submissions against the brute-force statement."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from claustro.plans import ingest as jobs
from tests import brute_force
from tests.conftest import data_root


def _docs(folder):
    rows = pq.read_table(os.path.join(folder, "submissions.parquet")).to_pylist()
    out = {}
    for r in rows:
        out.setdefault(r["submission_seq"], brute_force.parse(r["payload"]))
    return {seq: d for seq, d in out.items() if d is not None}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_validation_rules(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    expected = set()
    for seq, doc in _docs(folder).items():
        expected.update(brute_force.form_rule_errors(seq, doc))
    got = set()
    for job in (jobs.validate_records_job, jobs.validate_units_job, jobs.validate_projects_job):
        got.update(tuple(r) for r in job(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_flatten_and_defaults(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    docs = _docs(folder)
    exp_units = {(seq, i): (u["nombre"], u["campos"], u["area"], int(u["acad"][0]))
                 for seq, d in docs.items() for i, u in enumerate(d["units"], 1)}
    got_units = {(r["submission_seq"], r["position"]): (r["uni_nombre"], r["uni_campos_conocimiento"],
                                                        r["uni_area_cobertura"], r["uni_num_personal_academico"])
                 for r in jobs.flatten_units_job(spark, folder).collect()}
    assert got_units == exp_units

    exp_projects = {}
    for seq, d in docs.items():
        both = [("externo", p) for p in d["projects"]["externos"]] + [("interno", p) for p in d["projects"]["internos"]]
        for i, (tipo, p) in enumerate(both, 1):
            exp_projects[(seq, i)] = (tipo, p["titulo"], p["estado"], p["fin"])
    got_projects = {(r["submission_seq"], r["position"]): (r["pry_tipo"], r["pry_titulo"], r["pry_estado"], r["pry_fecha_fin"])
                    for r in jobs.flatten_projects_job(spark, folder).collect()}
    assert got_projects == exp_projects

    exp_defaults = {}
    for seq, d in docs.items():
        for lista in ("externos", "internos"):
            for i, p in enumerate(d["projects"][lista], 1):
                exp_defaults[(seq, lista, i)] = (p["codigo"], p["fuente"], p["estado"], p["inicio"])
    got_defaults = {(r["submission_seq"], r["lista"], r["position"]): (r["codigo"], r["fuente_financiamiento"],
                                                                       r["estado"], r["fecha_inicio"])
                    for r in jobs.apply_defaults_job(spark, folder).collect()}
    assert got_defaults == exp_defaults


def test_submission_staff_warnings(spark):
    folder = os.path.join(data_root(), "sf0.01")
    expected = set()
    for seq, d in _docs(folder).items():
        if not d["units"]:
            continue
        for rule, key, total in (("W01", "acad", "total_personal_academico"), ("W02", "apoyo", "total_personal_apoyo")):
            assigned = sum(u[key][0] for u in d["units"])
            declared = d["rei"][total][0]
            if assigned > declared:
                expected.add((seq, rule, int(declared), int(assigned)))
    got = {tuple(r) for r in jobs.submission_staff_warnings_job(spark, folder).collect()}
    assert got == expected
