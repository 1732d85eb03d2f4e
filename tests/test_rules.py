"""Hand-built cases for the request rules, form rules, shares and reports.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import Row

from claustro import schemas
from claustro.operators import documents, overviews, reports, retrieve, search, summary


def _catalog(spark):
    rows = [(1, "Escuela Uno", "ESPOL", "Guayaquil", True), (2, "Universidad Dos", "UDOS", "Quito", False),
            (3, "Universidad Tres", "UTRES", "Cuenca", None)]
    return spark.createDataFrame(rows, schemas.UNIVERSITIES)


def _records(spark, rows=()):
    return spark.createDataFrame([Row(**{f.name: r.get(f.name) for f in schemas.ANNUAL_RECORDS.fields})
                                  for r in rows], schemas.ANNUAL_RECORDS)


def _project(**kw):
    p = {"titulo": "Proyecto", "monto_financiamiento": 10, "num_participantes_internos": 1}
    p.update(kw)
    return p


def _payload(**kw):
    d = {"universidad_siglas": "ESPOL", "anio": 2025, "fecha_corte": "2025-12-31",
         "rei": {"total_personal_academico": 10, "total_personal_phd": 5},
         "unidades": [{"nombre": "Centro A"}], "proyectos": {"externos": [_project()], "internos": []}}
    d.update(kw)
    return json.dumps(d)


def test_a_payload_is_one_object_and_integers_have_no_fraction(spark):
    # Payloads made up for the test.
    raw = [_payload() + _payload(), _payload() + " tail", _payload() + "]", _payload() + ", 0", f" {_payload()}\n", f"[{_payload()}]"]
    raw += [_payload(rei={"total_estudiantes": x}) for x in (1.0000000001, "2.00000000001", 1e-12, 3.0, 1.5e7, "4.0")]
    docs = documents.parse_submissions(spark.createDataFrame([(i, None, p) for i, p in enumerate(raw)], schemas.SUBMISSIONS))
    assert {r["submission_seq"] for r in docs.where("NOT schema_error").collect()} == {4, 9, 10, 11}


def test_knowledge_fields_as_list_or_text(spark):
    texts = ['["Agua, suelo", " agua "]', "Agua, agua,, Suelo ", '["a", 1]', '["a"] x', "[]", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(overviews.field_names("t")).collect()
    assert [r[0] for r in found] == [["agua, suelo", "agua"], ["agua", "suelo"], ['["a"', "1]"], ['["a"] x'], [], [], None]


def _form(**kw):
    d = {"universidad_siglas": "ESPOL", "anio": "2025", "fecha_corte": "",
         "rei": {"total_personal_academico": "10", "total_personal_phd": "5"},
         "unidades": [{"nombre": "", "tipo": "CENTRO"}],
         "proyectos": {"externos": [{"titulo": "", "fecha_inicio": "", "fecha_fin": ""}], "internos": []}}
    d.update(kw)
    return json.dumps(d)


def test_clean_numbers(spark):
    form = json.dumps({"universidad_siglas": "X", "anio": "2025", "rei": {
        "total_estudiantes": "0012", "total_personal_academico": "", "total_personal_phd": "abc",
        "total_personal_contratado_inv": "1e3", "total_personal_apoyo": "Infinity",
        "pct_presupuesto_inv": "150", "presupuesto_externo": "-5", "presupuesto_interno": "1.234,5",
        "num_est_pregrado_proy": " 7", "num_alumni_pregrado_proy": 3, "num_est_posgrado_proy": "2.5",
        "num_alumni_posgrado_proy": None}, "unidades": [], "proyectos": {}})
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), "draft", form)], schemas.FORM_ENTRIES)
    got = {r["field"]: r["value"] for r in documents.clean_numbers(df).collect()}
    assert got == {"total_estudiantes": 12.0, "total_personal_academico": 0.0, "total_personal_phd": 0.0,
                   "total_personal_contratado_inv": 1000.0, "total_personal_apoyo": 0.0,
                   "pct_presupuesto_inv": 100.0, "presupuesto_externo": 0.0, "presupuesto_interno": 0.0,
                   "num_est_pregrado_proy": 7.0, "num_alumni_pregrado_proy": 3.0, "num_est_posgrado_proy": 2.5,
                   "num_alumni_posgrado_proy": 0.0}


def test_shares(spark):
    recs = _records(spark, [
        {"rei_id": 1, "rei_cat_id": 1, "rei_anio": 2025, "rei_total_personal_academico": 40, "rei_total_personal_phd": 23},
        {"rei_id": 2, "rei_cat_id": 1, "rei_anio": 2024, "rei_total_personal_academico": 10, "rei_total_personal_phd": 12},
        {"rei_id": 3, "rei_cat_id": 1, "rei_anio": 2023},
        {"rei_id": 4, "rei_cat_id": 1, "rei_anio": 2022, "rei_total_personal_academico": 850,
         "rei_total_personal_phd": 320, "rei_presupuesto_interno": Decimal(900000), "rei_presupuesto_externo": Decimal(1250000)},
    ])
    share = {r["rei_id"]: r["phd_share"] for r in reports.phd_share(recs).collect()}
    assert share == {1: 57, 2: 120, 3: 0, 4: 38}
    donut = {(r["rei_id"], r["slice"]): (r["value"], r["share"]) for r in reports.staff_distribution(recs).collect()}
    assert [donut[(4, s)] for s in (1, 2, 3, 4)] == [(320, 38), (530, 62), (0, 0), (0, 0)]
    assert donut[(2, 2)] == (0, 0)
    bars = {r["rei_id"]: (round(r["pct_interno"]), round(r["pct_externo"])) for r in reports.budget_comparison(recs).collect()}
    assert bars[4] == (72, 100) and bars[3] == (0, 0)


def test_money_text(spark):
    from pyspark.sql import functions as F
    from claustro.functions.expr import money_text

    df = spark.createDataFrame([(1234567.5,), (2.5,), (-2.5,), (0.0,)], "x double").select(
        money_text(F.col("x").cast("decimal(15,2)")).alias("m"))
    assert [r["m"] for r in df.collect()] == ["$1.234.568", "$3", "-$3", "$0"]


def test_search_accents_and_spaces(spark):
    units = spark.createDataFrame([Row(**{f.name: v for f, v in zip(schemas.RESEARCH_UNITS.fields,
                                   [1, 10, "Centro de Mecatrónica", "Robótica", "Nacional", 1, 1, None, True, None])})],
                                  schemas.RESEARCH_UNITS)
    recs = _records(spark, [{"rei_id": 10, "rei_cat_id": 1, "rei_anio": 2025}])
    searches = spark.createDataFrame([(1, " MECATRÓNICA "), (2, "mecatronica"), (3, "   "), (4, None),
                                      (5, "espol centro"), (6, "ón"), (7, "z")], schemas.UNIT_SEARCHES)
    got = {r["search_id"]: r["n_matches"] for r in search.search_units(searches, units, recs, _catalog(spark)).collect()}
    assert got == {1: 1, 2: 0, 3: 1, 4: 1, 5: 1, 6: 1, 7: 0}


def test_top_projects_ties_and_sides(spark):
    recs = _records(spark, [{"rei_id": 1, "rei_cat_id": 1, "rei_anio": 2025},
                            {"rei_id": 2, "rei_cat_id": 2, "rei_anio": 2025}])
    proj = [(i, 1 if i <= 4 else 2, "interno" if i % 2 else "externo", Decimal(100)) for i in range(1, 8)]
    projects = spark.createDataFrame(
        [Row(**{f.name: {"pry_id": p[0], "pry_rei_id": p[1], "pry_tipo": p[2],
                         "pry_monto_financiamiento": p[3]}.get(f.name) for f in schemas.RESEARCH_PROJECTS.fields})
         for p in proj], schemas.RESEARCH_PROJECTS)
    requests = spark.createDataFrame([(1, "ESPOL", "UDOS", 2025, None), (2, "ESPOL", "ESPOL", None, None),
                                      (3, None, "UNONE", 2025, None)], schemas.DASHBOARD_REQUESTS)
    top = reports.top_projects(requests, _catalog(spark), recs, projects).collect()
    first = [(r["side"], r["pry_id"]) for r in sorted(top, key=lambda r: (r["request_id"], r["rank"])) if r["request_id"] == 1]
    assert first == [("A", 2), ("A", 4), ("A", 1), ("A", 3), ("B", 6)]
    sides = {(r["request_id"], r["side"]) for r in retrieve.select_pairs(requests, _catalog(spark), recs).collect()}
    assert sides == {(1, "A"), (1, "B"), (2, "A"), (3, "A")}
    cmp = {r["request_id"]: r for r in reports.compare_universities(
        requests, _catalog(spark), recs, spark.createDataFrame([], schemas.RESEARCH_UNITS), projects).collect()}
    assert cmp[2]["siglas_b"] is None and cmp[3]["siglas_b"] == "UNONE" and cmp[3]["n_externos_b"] == 0


def test_summary_counts_projects_once(spark):
    recs = _records(spark, [{"rei_id": 1, "rei_cat_id": 1, "rei_anio": 2025,
                             "rei_presupuesto_externo": Decimal(2500000), "rei_presupuesto_interno": Decimal(1800000)}])
    units = spark.createDataFrame(
        [Row(**{f.name: {"uni_id": i, "uni_rei_id": 1, "uni_flag_es_centro": i == 1}.get(f.name)
                for f in schemas.RESEARCH_UNITS.fields}) for i in (1, 2, 3)], schemas.RESEARCH_UNITS)
    projects = spark.createDataFrame(
        [Row(**{f.name: v.get(f.name) for f in schemas.RESEARCH_PROJECTS.fields}) for v in (
            {"pry_id": 1, "pry_rei_id": 1, "pry_tipo": "externo", "pry_num_participantes_internos": 3,
             "pry_num_participantes_ext_nac": 2, "pry_num_participantes_ext_int": 1},
            {"pry_id": 2, "pry_rei_id": 1, "pry_tipo": "interno", "pry_num_participantes_internos": 4,
             "pry_num_participantes_ext_nac": 0, "pry_num_participantes_ext_int": 0})], schemas.RESEARCH_PROJECTS)
    s = summary.university_summary(recs, _catalog(spark), units, projects).collect()[0]
    f = summary.university_summary_fanout(recs, _catalog(spark), units, projects).collect()[0]
    assert (s["rei_total_participantes_externos"], s["rei_total_participantes_internos"]) == (6, 4)
    assert (f["rei_total_participantes_externos"], f["rei_total_participantes_internos"]) == (18, 12)
    assert (s["rei_total_centros"], s["rei_total_institutos"]) == (1, 2)
    assert str(s["rei_presupuesto_total_inv"]) == "4300000.00"


@pytest.mark.parametrize("declared,assigned,warn", [(10, 10, False), (10, 11, True)])
def test_staff_warning_threshold(spark, declared, assigned, warn):
    recs = _records(spark, [{"rei_id": 1, "rei_cat_id": 1, "rei_anio": 2025, "rei_total_personal_academico": declared}])
    units = spark.createDataFrame(
        [Row(**{f.name: {"uni_id": 1, "uni_rei_id": 1, "uni_num_personal_academico": assigned,
                         "uni_flag_es_centro": True}.get(f.name) for f in schemas.RESEARCH_UNITS.fields})],
        schemas.RESEARCH_UNITS)
    from claustro.operators import audit

    rules = {r["rule"] for r in audit.staff_overallocation(recs, units).collect()}
    assert ("W01" in rules) == warn


def test_form_profile_blocks_form_rule_failures(spark, tmp_path):
    import os

    from claustro.plans import ingest as ingest_jobs
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.001")
    api = {r["submission_seq"]: r["status"] for r in
           ingest_jobs.ingest_submissions_job(spark, folder, out_root=str(tmp_path / "api")).collect()}
    form = {r["submission_seq"]: r["status"] for r in
            ingest_jobs.ingest_submissions_job(spark, folder, out_root=str(tmp_path / "form"), profile="form").collect()}
    assert api.keys() == form.keys()
    for seq, status in form.items():
        if status != "form_error":
            assert status == api[seq] or api[seq] == "duplicate"
        else:
            assert api[seq] != "schema_error"


def test_schema_mismatch_is_refused(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from claustro.sources.tables import SchemaMismatch, read_tables

    folder = tmp_path / "tables"
    folder.mkdir()
    for name, schema in schemas.STORED_TABLES.items():
        df = spark.createDataFrame([], schema)
        df.write.parquet(str(folder / f"{name}.parquet"))
    # A universities file whose id is text instead of bigint (made up for the test).
    bad = folder / "bad"
    bad.mkdir()
    pq.write_table(pa.table({"cat_id": ["1"], "cat_nombre_oficial": ["x"], "cat_siglas": ["X"],
                             "cat_ciudad": ["y"], "cat_activa": [True]}), str(bad / "universities.parquet"))
    for name in ("annual_records", "research_units", "research_projects"):
        spark.createDataFrame([], schemas.STORED_TABLES[name]).write.parquet(str(bad / f"{name}.parquet"))
    assert {r["row_count"] for r in read_tables(spark, str(folder)).collect()} == {0}
    with pytest.raises(SchemaMismatch):
        read_tables(spark, str(bad))


def test_units_matching_single_query(spark):
    units = spark.createDataFrame([Row(**{f.name: v for f, v in zip(schemas.RESEARCH_UNITS.fields,
                                   [1, 10, "Centro de Mecatrónica", "Robótica", "Nacional", 1, 1, None, True, None])})],
                                  schemas.RESEARCH_UNITS)
    recs = _records(spark, [{"rei_id": 10, "rei_cat_id": 1, "rei_anio": 2025}])
    assert search.units_matching(units, recs, _catalog(spark), " MECATRÓNICA ").count() == 1
    assert search.units_matching(units, recs, _catalog(spark), "mecatronica").count() == 0
    assert search.units_matching(units, recs, _catalog(spark), "  ").count() == 1
