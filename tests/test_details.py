"""Re-nested details, JSON export, ingest round trip and replay."""

from __future__ import annotations

import json
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq

from claustro.operators import documents, retrieve
from claustro.plans import maintenance
from claustro.sources.tables import read_stored
from tests.conftest import data_root


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _expected_children(folder):
    cats = {c["cat_id"]: c for c in _rows(folder, "universities")}
    units, projects = {}, {}
    for u in _rows(folder, "research_units"):
        units.setdefault(u["uni_rei_id"], []).append(u)
    for p in _rows(folder, "research_projects"):
        projects.setdefault(p["pry_rei_id"], []).append(p)
    return cats, units, projects


def test_record_details_brute_force(spark):
    folder = os.path.join(data_root(), "sf0.01")
    cats, units, projects = _expected_children(folder)
    expected = {}
    for r in _rows(folder, "annual_records"):
        if r["rei_cat_id"] not in cats:
            continue
        us = sorted(units.get(r["rei_id"], []), key=lambda u: u["uni_id"])
        ps = sorted(projects.get(r["rei_id"], []), key=lambda p: p["pry_id"])
        expected[r["rei_id"]] = (
            cats[r["rei_cat_id"]]["cat_siglas"], r["rei_anio"],
            [(u["uni_id"], u["uni_nombre"], u["uni_presupuesto_anual"]) for u in us],
            [(p["pry_id"], p["pry_titulo"]) for p in ps if p["pry_tipo"] == "externo"],
            [(p["pry_id"], p["pry_tipo"]) for p in ps if p["pry_tipo"] != "externo"],
            len(us) + len(ps),
        )
    t = read_stored(spark, folder)
    got = {}
    for r in retrieve.record_details(t["annual_records"], t["universities"], t["research_units"],
                                     t["research_projects"]).collect():
        got[r["rei_id"]] = (
            r["cat_siglas"], r["anio"],
            [(u["uni_id"], u["nombre"], u["presupuesto_anual"]) for u in r["unidades"]],
            [(p["pry_id"], p["titulo"]) for p in r["externos"]],
            [(p["pry_id"], p["tipo"]) for p in r["internos"]],
            r["n_children"],
        )
    assert got == expected


def _money(v):
    return None if v is None else f"{Decimal(v):.2f}"


def test_export_details_round_trip(spark):
    folder = os.path.join(data_root(), "odd")
    cats, units, projects = _expected_children(folder)
    records = {r["rei_id"]: r for r in _rows(folder, "annual_records") if r["rei_cat_id"] in cats}
    got = {r["rei_id"]: json.loads(r["json"]) for r in maintenance.export_details_job(spark, folder).collect()}
    assert set(got) == set(records)
    for rei_id, doc in got.items():
        r = records[rei_id]
        assert doc["universidad"]["cat_id"] == r["rei_cat_id"]
        assert doc["rei"]["presupuesto_externo"] == _money(r["rei_presupuesto_externo"])
        assert doc["rei"]["fecha_corte"] == (r["rei_fecha_corte"].isoformat() if r["rei_fecha_corte"] else None)
        assert "total_estudiantes" in doc["rei"]
        us = sorted(units.get(rei_id, []), key=lambda u: u["uni_id"])
        assert [u["uni_id"] for u in doc["unidades"]] == [u["uni_id"] for u in us]
        assert [u["presupuesto_anual"] for u in doc["unidades"]] == [_money(u["uni_presupuesto_anual"]) for u in us]
        ext = [p["pry_id"] for p in sorted(projects.get(rei_id, []), key=lambda p: p["pry_id"]) if p["pry_tipo"] == "externo"]
        assert [p["pry_id"] for p in doc["proyectos"]["externos"]] == ext
        assert len(doc["proyectos"]["externos"]) + len(doc["proyectos"]["internos"]) == len(projects.get(rei_id, []))


def test_dashboard_reports_consistent(spark):
    from claustro.plans import reporting

    folder = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="dashboard-")
    rows = {r["request_id"]: r for r in maintenance.dashboard_reports_job(spark, folder, out_root=os.path.join(out, "d")).collect()}
    requests = {r["request_id"] for r in _rows(folder, "dashboard_requests")}
    assert set(rows) == requests
    assert all(0 <= r["n_top_projects"] <= 5 for r in rows.values())
    units = {}
    for r in reporting.combined_units_job(spark, folder).collect():
        units[r["request_id"]] = units.get(r["request_id"], 0) + 1
    assert {k: v["n_unit_rows"] for k, v in rows.items() if v["n_unit_rows"]} == units
    assert all(r["n_unit_rows"] == 0 and r["n_top_projects"] == 0 for r in rows.values() if r["no_data"])
