"""Web-form jobs against a plain-Python model of the form."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from claustro.plans import ingest as jobs
from tests import brute_forms
from tests.conftest import data_root


def _forms(folder):
    return pq.read_table(os.path.join(folder, "form_entries.parquet")).to_pylist()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_clean_numbers(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    expected = {}
    for f in _forms(folder):
        d = brute_forms.parse(f["form"])
        for m, v in d["rei"].items():
            expected[(f["entry_seq"], "rei", 0, m)] = v
        for i, u in enumerate(d["units"], 1):
            for n in brute_forms.UNIT_NUMS:
                expected[(f["entry_seq"], "unidad", i, n)] = u[n]
        for scope, name in (("externo", "externos"), ("interno", "internos")):
            for i, p in enumerate(d["projects"][name], 1):
                for n in brute_forms.PROJECT_NUMS:
                    expected[(f["entry_seq"], scope, i, n)] = p[n]
    got = {(r["entry_seq"], r["scope"], r["position"], r["field"]): r["value"]
           for r in jobs.clean_numbers_job(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_form_rules_summary_and_normalisation(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    forms = _forms(folder)
    exp_errors, exp_summary, exp_norm, exp_drop = {}, {}, {}, {}
    for f in forms:
        d = brute_forms.parse(f["form"])
        errs = brute_forms.errors(d)
        for i, e in enumerate(errs, 1):
            exp_errors[(f["entry_seq"], i)] = e
        exp_summary[f["entry_seq"]] = (len(errs), errs[0][2] if errs else None, errs[0][0] if errs else None,
                                       f["mode"] == "final" and bool(errs))
        dates = [p[k] for n in ("externos", "internos") for p in d["projects"][n] for k in ("inicio", "fin")]
        exp_norm[f["entry_seq"]] = (int(d["anio"]), brute_forms.form_date(d["fecha"]),
                                    sum(1 for u in d["units"] if u["tipo"] != "INSTITUTO"),
                                    sum(1 for u in d["units"] if u["tipo"] == "INSTITUTO"),
                                    sum(1 for x in dates if brute_forms.form_date(x) is None))
        exp_drop[f["entry_seq"]] = (sum(1 for u in d["units"] if not brute_forms.blank(u["nombre"])),
                                    sum(1 for p in d["projects"]["externos"] if not brute_forms.blank(p["titulo"])),
                                    sum(1 for p in d["projects"]["internos"] if not brute_forms.blank(p["titulo"])))
    got_errors = {(r["entry_seq"], r["error_no"]): (r["scope"], r["position"], r["rule"], r["field"])
                  for r in jobs.validate_form_entries_job(spark, folder).collect()}
    assert got_errors == exp_errors
    got_summary = {r["entry_seq"]: (r["n_errors"], r["first_rule"], r["first_scope"], r["blocked"])
                   for r in jobs.validation_summary_job(spark, folder).collect()}
    assert got_summary == exp_summary
    got_norm = {r["entry_seq"]: (r["anio"], r["fecha_corte"], r["n_centros"], r["n_institutos"], r["n_fechas_nulas"])
                for r in jobs.normalize_forms_job(spark, folder).collect()}
    assert got_norm == exp_norm
    got_drop = {r["entry_seq"]: (r["n_unidades"], r["n_externos"], r["n_internos"])
                for r in jobs.drop_blank_children_job(spark, folder).collect()}
    assert got_drop == exp_drop


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ingest_form_entries_statuses(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    cats = pq.read_table(os.path.join(folder, "universities.parquet")).to_pylist()
    catalog = {}
    for c in sorted(cats, key=lambda r: r["cat_id"]):
        catalog.setdefault(c["cat_siglas"], c["cat_id"])
    stored = {(r["rei_cat_id"], r["rei_anio"]) for r in
              pq.read_table(os.path.join(folder, "annual_records.parquet")).to_pylist()}
    expected = brute_forms.statuses([(f["entry_seq"], f["mode"], f["form"]) for f in _forms(folder)], catalog, stored)
    got = {r["entry_seq"]: r["status"] for r in jobs.ingest_form_entries_job(spark, folder).collect()}
    assert got == expected
