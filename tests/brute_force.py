"""A plain-Python statement of the request rules, used to check the Spark jobs.

It reads each payload with the json module and applies the rules one
submission at a time; it is deliberately simple and slow.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from claustro import schemas

NUM_RE = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$")
DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
INT_MAX = 2147483647
LIMIT = Decimal(10) ** 29


class Bad(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("repeated key")
    return dict(pairs)


def number(obj, key, integer):
    if key not in obj:
        return Decimal(0), False
    v = obj[key]
    if v is None or isinstance(v, bool):
        raise Bad("null or bool number")
    if isinstance(v, int):
        d = Decimal(v)
    elif isinstance(v, float):
        d = Decimal(repr(v))
    elif isinstance(v, str) and NUM_RE.match(v):
        d = Decimal(v.strip())
    else:
        raise Bad("not a number")
    if abs(d) >= LIMIT:
        return None, True
    if integer and d != d.to_integral_value():
        raise Bad("fraction")
    return d, False


def text(obj, key, required, default=None):
    if key not in obj or obj[key] is None:
        if required:
            raise Bad("missing text")
        return default
    if not isinstance(obj[key], str):
        raise Bad("text kind")
    return obj[key]


def date(obj, key):
    if key not in obj or obj[key] is None:
        return None
    v = obj[key]
    if not isinstance(v, str) or not DATE_RE.match(v):
        raise Bad("date")
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        raise Bad("date") from None


def lst(obj, key):
    if key not in obj:
        return []
    v = obj[key]
    if not isinstance(v, list) or any(not isinstance(e, dict) for e in v):
        raise Bad("list")
    return v


def parse(payload):
    """The parsed document, or None when the payload breaks the schema."""
    try:
        d = json.loads(payload, object_pairs_hook=_pairs)
        if not isinstance(d, dict):
            raise Bad("not an object")
        doc = {"siglas": text(d, "universidad_siglas", True)}
        if "anio" not in d:
            raise Bad("anio")
        doc["anio"], doc["anio_over"] = number(d, "anio", True)
        doc["fecha"] = date(d, "fecha_corte")
        if not isinstance(d.get("rei"), dict) or not isinstance(d.get("proyectos"), dict):
            raise Bad("rei or proyectos")
        ints = set(schemas.RECORD_COUNTERS + schemas.RECORD_PROJECT_COUNTERS)
        doc["rei"] = {m: number(d["rei"], m, m in ints) for m in schemas.RECORD_MEASURES}
        doc["units"] = []
        for u in lst(d, "unidades"):
            tipo = u.get("tipo")
            doc["units"].append({
                "tipo": tipo if isinstance(tipo, str) else "CENTRO",
                "nombre": text(u, "nombre", True),
                "campos": text(u, "campos_conocimiento", False, ""),
                "area": text(u, "area_cobertura", False, ""),
                "acad": number(u, "num_personal_academico", True),
                "apoyo": number(u, "num_personal_apoyo", True),
                "presupuesto": number(u, "presupuesto_anual", False),
            })
        doc["projects"] = {}
        for name in ("externos", "internos"):
            out = []
            for p in lst(d["proyectos"], name):
                estado = text(p, "estado", False, None)
                out.append({
                    "titulo": text(p, "titulo", True),
                    "codigo": text(p, "codigo", False, ""),
                    "fuente": text(p, "fuente_financiamiento", False, ""),
                    "estado": estado if estado else "Activo",
                    "monto": number(p, "monto_financiamiento", False),
                    "counts": [number(p, c, True) for c in schemas.PROJECT_COUNTERS],
                    "inicio": date(p, "fecha_inicio"),
                    "fin": date(p, "fecha_fin"),
                })
            doc["projects"][name] = out
        return doc
    except (Bad, json.JSONDecodeError, InvalidOperation, RecursionError):
        return None


def _int_bad(pair):
    v, over = pair
    return over or v < 0 or v > INT_MAX


def _money_bad(pair):
    v, over = pair
    if over:
        return True
    r = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return r < 0 or r >= Decimal(10) ** 13


def record_bad(doc):
    if doc["anio_over"] or not (schemas.RECORD_YEAR_MIN <= doc["anio"] <= schemas.RECORD_YEAR_MAX):
        return True
    rei = doc["rei"]
    for m in schemas.RECORD_COUNTERS + schemas.RECORD_PROJECT_COUNTERS:
        if _int_bad(rei[m]):
            return True
    pct, over = rei["pct_presupuesto_inv"]
    if over:
        return True
    pct = pct.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if pct < 0 or pct > 100:
        return True
    return _money_bad(rei["presupuesto_externo"]) or _money_bad(rei["presupuesto_interno"])


def child_bad(doc):
    for u in doc["units"]:
        if _int_bad(u["acad"]) or _int_bad(u["apoyo"]) or _money_bad(u["presupuesto"]):
            return True
        if len(u["nombre"]) > 200 or len(u["area"]) > 200:
            return True
    for ps in doc["projects"].values():
        for p in ps:
            if _money_bad(p["monto"]) or any(_int_bad(c) for c in p["counts"]):
                return True
            if len(p["titulo"]) > 300 or max(len(p["codigo"]), len(p["fuente"]), len(p["estado"])) > 50:
                return True
    return False


def statuses(submissions, catalog, stored_keys):
    """{seq: status} for rows of (seq, payload); catalog maps acronym to id."""
    by_seq = {}
    for seq, payload in submissions:
        by_seq.setdefault(seq, payload)
    claimed = set(stored_keys)
    out = {}
    for seq in sorted(by_seq):
        doc = parse(by_seq[seq])
        if doc is None:
            out[seq] = "schema_error"
            continue
        cat = catalog.get(doc["siglas"])
        if cat is None:
            out[seq] = "unknown_university"
        elif record_bad(doc):
            out[seq] = "invalid_record"
        elif (cat, int(doc["anio"])) in claimed:
            out[seq] = "duplicate"
        elif child_bad(doc):
            out[seq] = "invalid_child"
        else:
            out[seq] = "created"
            claimed.add((cat, int(doc["anio"])))
    return out


def blank(text):
    return text is None or all(ch.isspace() or ch == "\ufeff" for ch in text)


def form_rule_errors(seq, doc):
    """(seq, scope, position, rule, field) of every form-rule failure, in display order."""
    out = []
    rei = {k: v for k, (v, _) in doc["rei"].items()}
    if blank(doc["siglas"]):
        out.append((seq, "rei", 0, "V01", "universidad_siglas"))
    if not (2015 <= doc["anio"] <= 2026):
        out.append((seq, "rei", 0, "V02", "anio"))
    for m in schemas.RECORD_COUNTERS + schemas.RECORD_PROJECT_COUNTERS:
        if rei[m] is not None and rei[m] < 0:
            out.append((seq, "rei", 0, "V03", m))
    if rei["total_personal_phd"] > rei["total_personal_academico"]:
        out.append((seq, "rei", 0, "V04", "total_personal_phd"))
    if rei["pct_presupuesto_inv"] < 0 or rei["pct_presupuesto_inv"] > 100:
        out.append((seq, "rei", 0, "V05", "pct_presupuesto_inv"))
    if rei["presupuesto_externo"] < 0:
        out.append((seq, "rei", 0, "V06", "presupuesto_externo"))
    if rei["presupuesto_interno"] < 0:
        out.append((seq, "rei", 0, "V07", "presupuesto_interno"))
    for i, u in enumerate(doc["units"], 1):
        if blank(u["nombre"]):
            out.append((seq, "unidad", i, "V08", "nombre"))
        if u["tipo"] not in ("CENTRO", "INSTITUTO"):
            out.append((seq, "unidad", i, "V09", "tipo"))
        for key, rule, field in (("acad", "V10", "num_personal_academico"), ("apoyo", "V11", "num_personal_apoyo"),
                                 ("presupuesto", "V12", "presupuesto_anual")):
            if u[key][0] is not None and u[key][0] < 0:
                out.append((seq, "unidad", i, rule, field))
    for scope, name in (("externo", "externos"), ("interno", "internos")):
        for i, p in enumerate(doc["projects"][name], 1):
            if blank(p["titulo"]):
                out.append((seq, scope, i, "V13", "titulo"))
            if p["monto"][0] is not None and p["monto"][0] < 0:
                out.append((seq, scope, i, "V14", "monto_financiamiento"))
            if any(c[0] is not None and c[0] < 0 for c in p["counts"]):
                out.append((seq, scope, i, "V15", "participantes"))
            if p["inicio"] and p["fin"] and p["fin"] <= p["inicio"]:
                out.append((seq, scope, i, "V16", "fecha_fin"))
    return out
