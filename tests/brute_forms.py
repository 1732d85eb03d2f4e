"""A plain-Python model of the web form: number cleaning, rules and submission."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

from claustro import schemas
from tests.brute_force import blank

__all__ = ["blank", "clean", "errors", "form_date", "number", "parse", "statuses"]

JS_NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_WS = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
SPACE = re.compile(rf"^{_WS}+|{_WS}+$")
UNIT_NUMS = ["num_personal_academico", "num_personal_apoyo", "presupuesto_anual"]
PROJECT_NUMS = ["monto_financiamiento"] + schemas.PROJECT_COUNTERS


def _text(v):
    """What a string field of the form holds (JSON values other than text are shown as text)."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v) if isinstance(v, (dict, list)) else None


def number(v) -> float:
    if v is None or isinstance(v, bool):
        return 0.0
    if isinstance(v, (int, float)):
        return float(v) if math.isfinite(float(v)) else 0.0
    if not isinstance(v, str):
        return 0.0
    t = SPACE.sub("", v)
    if t == "":
        return 0.0
    if not JS_NUMBER.match(t):
        return 0.0
    f = float(t)
    return f if math.isfinite(f) else 0.0


def clean(v, percent=False) -> float:
    x = max(0.0, number(v))
    return min(100.0, x) if percent else x


def form_date(t):
    if not isinstance(t, str) or not DATE_RE.match(t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def parse(form: str) -> dict:
    d = json.loads(form)
    rei = d.get("rei") or {}
    pr = d.get("proyectos") or {}
    return {
        "siglas": _text(d.get("universidad_siglas")),
        "anio": number(d.get("anio")),
        "fecha": _text(d.get("fecha_corte")),
        "rei": {m: clean(rei.get(m), m == "pct_presupuesto_inv") for m in schemas.RECORD_MEASURES},
        "units": [{"nombre": _text(u.get("nombre")), "tipo": _text(u.get("tipo")),
                   "campos": _text(u.get("campos_conocimiento")), "area": _text(u.get("area_cobertura")),
                   **{n: clean(u.get(n)) for n in UNIT_NUMS}} for u in (d.get("unidades") or [])],
        "projects": {name: [{"titulo": _text(p.get("titulo")), "codigo": _text(p.get("codigo")),
                             "fuente": _text(p.get("fuente_financiamiento")), "estado": _text(p.get("estado")),
                             "inicio": _text(p.get("fecha_inicio")), "fin": _text(p.get("fecha_fin")),
                             **{n: clean(p.get(n)) for n in PROJECT_NUMS}} for p in (pr.get(name) or [])]
                     for name in ("externos", "internos")},
    }


def errors(doc) -> list[tuple]:
    out = []
    rei = doc["rei"]
    if blank(doc["siglas"]):
        out.append(("rei", 0, "V01", "universidad_siglas"))
    if not (2015 <= doc["anio"] <= 2026):
        out.append(("rei", 0, "V02", "anio"))
    for m in schemas.RECORD_COUNTERS + schemas.RECORD_PROJECT_COUNTERS:
        if rei[m] < 0:
            out.append(("rei", 0, "V03", m))
    if rei["total_personal_phd"] > rei["total_personal_academico"]:
        out.append(("rei", 0, "V04", "total_personal_phd"))
    if rei["pct_presupuesto_inv"] < 0 or rei["pct_presupuesto_inv"] > 100:
        out.append(("rei", 0, "V05", "pct_presupuesto_inv"))
    if rei["presupuesto_externo"] < 0:
        out.append(("rei", 0, "V06", "presupuesto_externo"))
    if rei["presupuesto_interno"] < 0:
        out.append(("rei", 0, "V07", "presupuesto_interno"))
    for i, u in enumerate(doc["units"], 1):
        if blank(u["nombre"]):
            out.append(("unidad", i, "V08", "nombre"))
        if u["tipo"] not in ("CENTRO", "INSTITUTO"):
            out.append(("unidad", i, "V09", "tipo"))
        for n, rule in zip(UNIT_NUMS, ("V10", "V11", "V12")):
            if u[n] < 0:
                out.append(("unidad", i, rule, n))
    for scope, name in (("externo", "externos"), ("interno", "internos")):
        for i, p in enumerate(doc["projects"][name], 1):
            if blank(p["titulo"]):
                out.append((scope, i, "V13", "titulo"))
            if p["monto_financiamiento"] < 0:
                out.append((scope, i, "V14", "monto_financiamiento"))
            if any(p[c] < 0 for c in schemas.PROJECT_COUNTERS):
                out.append((scope, i, "V15", "participantes"))
            if p["inicio"] and p["fin"] and p["fin"] <= p["inicio"]:
                out.append((scope, i, "V16", "fecha_fin"))
    return out


def _frac(x):
    return x != math.floor(x)


def _money_bad(x):
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) >= Decimal(10) ** 13


def statuses(entries, catalog, stored_keys):
    """{entry_seq: status} for final entries, in entry order."""
    claimed = set(stored_keys)
    out = {}
    for seq, mode, form in sorted(entries):
        if mode != "final":
            continue
        doc = parse(form)
        if errors(doc):
            out[seq] = "form_error"
            continue
        units = [u for u in doc["units"] if not blank(u["nombre"])]
        projects = [p for name in ("externos", "internos") for p in doc["projects"][name] if not blank(p["titulo"])]
        dates = [doc["fecha"]] + [p[k] for p in projects for k in ("inicio", "fin")]
        ints = [doc["rei"][m] for m in schemas.RECORD_COUNTERS + schemas.RECORD_PROJECT_COUNTERS]
        ints += [u[n] for u in units for n in UNIT_NUMS[:2]] + [p[c] for p in projects for c in schemas.PROJECT_COUNTERS]
        if _frac(doc["anio"]) or any(_frac(x) for x in ints) or any(d and form_date(d) is None for d in dates):
            out[seq] = "schema_error"
            continue
        cat = catalog.get(doc["siglas"])
        rei = doc["rei"]
        if cat is None:
            out[seq] = "unknown_university"
        elif (not 2020 <= doc["anio"] <= 2050 or any(x > 2147483647 for x in ints[:9])
              or _money_bad(rei["presupuesto_externo"]) or _money_bad(rei["presupuesto_interno"])):
            out[seq] = "invalid_record"
        elif (cat, int(doc["anio"])) in claimed:
            out[seq] = "duplicate"
        elif (any(len(u["nombre"]) > 200 or len(u["area"] or "") > 200 or _money_bad(u["presupuesto_anual"])
                  for u in units)
              or any(len(p["titulo"]) > 300 or len(p["codigo"] or "") > 50 or len(p["fuente"] or "") > 50
                     or len(p["estado"] or "Activo") > 50 or _money_bad(p["monto_financiamiento"]) for p in projects)
              or any(x > 2147483647 for x in ints[9:])):
            out[seq] = "invalid_child"
        else:
            out[seq] = "created"
            claimed.add((cat, int(doc["anio"])))
    return out
