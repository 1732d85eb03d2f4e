"""Parsing of report submissions (JSON) and web-form entries into one typed
nested document per row.

Submissions are read with a declared nested schema whose leaves are VARIANT,
so a missing key (SQL null) stays distinguishable from a JSON null and from
a value of the wrong kind. The request rules are then plain expressions:

* the payload must be one JSON object without repeated keys;
* universidad_siglas, anio, rei and proyectos are required, and so are each
  unit's nombre and each project's titulo;
* a number may be a JSON number or numeric text; null, other text, booleans
  and fractions for integer fields are errors; a missing number is 0;
* dates are yyyy-mm-dd text or null; optional text may be null (it becomes
  ""); a missing, null or empty estado becomes Activo;
* unknown keys are ignored; a missing list is empty.

Numbers are kept as decimal(38,9) until the stored columns are written, so
that "too large for its column" is a later, separate decision; a number
beyond decimal(38,9) sets the element's overflow flag.

Web-form entries carry every number as text. They are read with string
leaves and cleaned the way the form's inputs clean them. Everything is
JVM-side array and variant expressions, one row at a time, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from claustro import schemas
from claustro.session import stored

DEC = "decimal(38,9)"

UNIT_TEXT = ["nombre", "campos_conocimiento", "area_cobertura", "tipo"]
UNIT_NUMS = list(schemas.UNIT_NUMBERS)
PROJECT_TEXT = ["codigo", "titulo", "fuente_financiamiento", "estado"]
PROJECT_NUMS = ["monto_financiamiento"] + schemas.PROJECT_COUNTERS
PROJECT_DATES = ["fecha_inicio", "fecha_fin"]
INTEGER_FIELDS = set(schemas.RECORD_COUNTERS + schemas.RECORD_PROJECT_COUNTERS + schemas.PROJECT_COUNTERS
                     + ["num_personal_academico", "num_personal_apoyo"])


def _leaf_struct(names, leaf):
    return StructType([StructField(n, leaf) for n in names])


def document_schema(leaf) -> StructType:
    """The request document with every leaf of type `leaf`."""
    unit = _leaf_struct(UNIT_TEXT + UNIT_NUMS, leaf)
    project = _leaf_struct(PROJECT_TEXT + PROJECT_NUMS + PROJECT_DATES, leaf)
    return StructType([
        StructField("universidad_siglas", leaf),
        StructField("anio", leaf),
        StructField("fecha_corte", leaf),
        StructField("rei", _leaf_struct(schemas.RECORD_MEASURES, leaf)),
        StructField("unidades", ArrayType(unit)),
        StructField("proyectos", StructType([
            StructField("externos", ArrayType(project)),
            StructField("internos", ArrayType(project)),
        ])),
    ])


SUBMISSION_SCHEMA = document_schema(VariantType())
FORM_SCHEMA = document_schema(StringType())

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


# ------------------------------------------------------------ variant leaves
#
# A leaf is read in three steps, written in SQL: its kind, then its value by
# that kind, then whether the value breaks a rule. Each step uses what the one
# before found, as expressions inside array functions are evaluated one by one
# for every leaf. A leaf of the expected kind thus costs one conversion and a
# few comparisons; only others meet the regular expressions. The kind is null
# for a missing key and VOID for a JSON null.

_NUM_RE = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
_FRACTION_RE = r"^[^eE]*\.\d*[1-9]\d*\s*$|[eE]-"
_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"

_NUMERIC_FIELDS = set(schemas.RECORD_MEASURES) | set(UNIT_NUMS) | set(PROJECT_NUMS) | {"anio"}
_DATE_FIELDS = {*PROJECT_DATES, "fecha_corte"}


def _kinds(prefix: str, names: list[str]) -> str:
    """First step: kind and variant of each leaf."""
    return ", ".join(f"'{n}_k', schema_of_variant({prefix}.{n}), '{n}_x', {prefix}.{n}" for n in names)


def _text(a: str) -> str:
    return f"try_variant_get({a}_x, '$', 'string')"


def _is_number(a: str) -> str:
    return f"({a}_k = 'BIGINT' OR {a}_k LIKE 'DECIMAL%' OR {a}_k = 'DOUBLE')"


def _value(a: str, name: str) -> str:
    text = _text(a)
    if name in _NUMERIC_FIELDS:
        return (f"CASE WHEN {a}_k IS NULL THEN CAST(0 AS {DEC}) "
                f"WHEN {_is_number(a)} THEN try_variant_get({a}_x, '$', '{DEC}') "
                f"WHEN {a}_k = 'STRING' AND {text} RLIKE r'{_NUM_RE}' THEN try_cast(trim({text}) AS {DEC}) END")
    if name in _DATE_FIELDS:
        return f"CASE WHEN {a}_k = 'STRING' AND {text} RLIKE r'{_DATE_RE}' THEN try_to_date({text}, 'yyyy-MM-dd') END"
    return f"CASE WHEN {a}_k = 'STRING' THEN {text} END"


def _values(prefix: str, names: list[str]) -> str:
    """Second step: the value (v) of each leaf, null where it has none of the field's type."""
    return ", ".join(f"'{n}_k', {prefix}.{n}_k, '{n}_x', {prefix}.{n}_x, '{n}_v', {_value(f'{prefix}.{n}', n)}" for n in names)


def _num_overflow(a: str) -> str:
    """A number, or numeric text, that is too large."""
    return f"({a}_v IS NULL AND ({_is_number(a)} OR ({a}_k = 'STRING' AND {_text(a)} RLIKE r'{_NUM_RE}')))"


def _bad(a: str, name: str, required: bool = False) -> str:
    """Third step: the leaf breaks the request rules of its field."""
    if name in _NUMERIC_FIELDS:
        bad = f"({a}_v IS NULL AND NOT {_num_overflow(a)})"
        if name not in INTEGER_FIELDS and name != "anio":
            return bad
        # Values keep nine decimal places; the text shows a smaller fraction.
        fraction = f"{a}_v <> floor({a}_v) OR (contains({_text(a)}, '.') AND {_text(a)} RLIKE r'{_FRACTION_RE}')"
        return f"({bad} OR coalesce({a}_k <> 'BIGINT' AND ({fraction}), false))"
    if required:
        return f"coalesce({a}_k <> 'STRING', true)"
    if name in _DATE_FIELDS:
        return f"({a}_v IS NULL AND coalesce({a}_k <> 'VOID', false))"
    return f"coalesce({a}_k <> 'STRING' AND {a}_k <> 'VOID', false)"


def _any(parts: list[str]) -> str:
    return "(" + " OR ".join(parts) + ")"


def _overflow(prefix: str, names: list[str]) -> str:
    return _any([_num_overflow(f"{prefix}.{n}") for n in names])


def _unit_sql(u: str) -> str:
    errors = [f"{u}.missing", _bad(f"{u}.nombre", "nombre", True)]
    errors += [_bad(f"{u}.{n}", n) for n in ["campos_conocimiento", "area_cobertura", *UNIT_NUMS]]
    return "named_struct(" + ", ".join([
        f"'nombre', {u}.nombre_v",
        f"'campos_conocimiento', coalesce({u}.campos_conocimiento_v, '')",
        f"'area_cobertura', coalesce({u}.area_cobertura_v, '')",
        *[f"'{n}', {u}.{n}_v" for n in UNIT_NUMS],
        f"'tipo', coalesce({u}.tipo_v, 'CENTRO')",
        "'es_centro', true",
        f"'overflow', {_overflow(u, UNIT_NUMS)}",
        f"'error', {_any(errors)}",
    ]) + ")"


def _project_sql(p: str) -> str:
    errors = [f"{p}.missing", _bad(f"{p}.titulo", "titulo", True)]
    errors += [_bad(f"{p}.{n}", n) for n in ["codigo", "fuente_financiamiento", "estado", *PROJECT_NUMS, *PROJECT_DATES]]
    return "named_struct(" + ", ".join([
        f"'titulo', {p}.titulo_v",
        f"'codigo', coalesce({p}.codigo_v, '')",
        f"'fuente_financiamiento', coalesce({p}.fuente_financiamiento_v, '')",
        f"'estado', coalesce(nullif({p}.estado_v, ''), '{schemas.DEFAULT_STATUS}')",
        *[f"'{n}', {p}.{n}_v" for n in PROJECT_NUMS + PROJECT_DATES],
        f"'overflow', {_overflow(p, PROJECT_NUMS)}",
        f"'error', {_any(errors)}",
    ]) + ")"


def _list_sql(path: str, names: list[str], element: str) -> str:
    """All three steps for the elements of a list."""
    kinds = f"transform(coalesce({path}, array()), x -> named_struct('missing', x IS NULL, {_kinds('x', names)}))"
    values = f"transform({kinds}, x -> named_struct('missing', x.missing, {_values('x', names)}))"
    return f"transform({values}, x -> {element})"


def parse_submission_documents(raw: DataFrame, seq_col: str = "submission_seq",
                               payload_col: str = "payload", materialize: bool = True) -> DataFrame:
    """Typed documents of raw submissions, one per distinct sequence number.

    Output columns: seq, schema_error, universidad_siglas, anio, anio_overflow,
    fecha_corte, rei (struct of the twelve measures), rei_overflow, unidades,
    externos, internos. Rows repeated whole (same sequence number) count once.

    The parse is a very wide expression, and every later step refers to the
    document arrays several times. With materialize (the default) the
    documents are written to the shared folder, so later steps read the
    columns they need instead of planning the parse into each reference.
    """
    src = raw.dropDuplicates([seq_col]).select(
        F.col(seq_col).alias("seq"),
        # The parser ignores what follows a value. Inside a list, with a 0 after it, a payload must be one value.
        F.try_parse_json(F.concat(F.lit("["), payload_col, F.lit(",0]"))).alias("_list"),
        F.from_json(payload_col, SUBMISSION_SCHEMA).alias("_d"),
        F.regexp_like(F.col(payload_col), F.lit(r"^\s*\{")).alias("_object"),
    )
    alone = F.expr("variant_get(_list, '$[1]', 'variant') IS NOT NULL AND variant_get(_list, '$[2]', 'variant') IS NULL")
    src = src.withColumn("_v", F.when(alone, F.expr("variant_get(_list, '$[0]', 'variant')")))
    unit_names = UNIT_TEXT + UNIT_NUMS
    project_names = PROJECT_TEXT + PROJECT_NUMS + PROJECT_DATES
    header = ["universidad_siglas", "anio", "fecha_corte"]
    kinds = src.selectExpr(
        "seq",
        "_v IS NOT NULL AND coalesce(_object, false) AS _json_ok",
        "_d.rei IS NULL AS _rei_missing",
        "_d.proyectos IS NULL AS _pry_missing",
        "variant_get(_v, '$.unidades', 'variant') IS NOT NULL AND _d.unidades IS NULL AS _units_bad",
        "variant_get(_v, '$.proyectos.externos', 'variant') IS NOT NULL AND _d.proyectos.externos IS NULL AS _ext_bad",
        "variant_get(_v, '$.proyectos.internos', 'variant') IS NOT NULL AND _d.proyectos.internos IS NULL AS _int_bad",
        f"named_struct({_kinds('_d', header)}) AS _header",
        f"named_struct({_kinds('_d.rei', schemas.RECORD_MEASURES)}) AS _rei",
        f"{_list_sql('_d.unidades', unit_names, _unit_sql('x'))} AS unidades",
        f"{_list_sql('_d.proyectos.externos', project_names, _project_sql('x'))} AS externos",
        f"{_list_sql('_d.proyectos.internos', project_names, _project_sql('x'))} AS internos",
    )
    values = kinds.withColumns({"_header": F.expr(f"named_struct({_values('_header', header)})"),
                                "_rei": F.expr(f"named_struct({_values('_rei', schemas.RECORD_MEASURES)})")})
    rei_values = ", ".join(f"'{n}', _rei.{n}_v" for n in schemas.RECORD_MEASURES)
    errors = [_bad("_header.universidad_siglas", "universidad_siglas", True), "_header.anio_k IS NULL",
              _bad("_header.anio", "anio"), _bad("_header.fecha_corte", "fecha_corte"),
              *[_bad(f"_rei.{n}", n) for n in schemas.RECORD_MEASURES]]
    typed = values.selectExpr(
        "seq",
        f"_json_ok AND NOT (_rei_missing OR _pry_missing OR _units_bad OR _ext_bad OR _int_bad OR {_any(errors)}) AS _header_ok",
        "_header.universidad_siglas_v AS universidad_siglas",
        "_header.anio_v AS anio",
        f"{_overflow('_header', ['anio'])} AS anio_overflow",
        "_header.fecha_corte_v AS fecha_corte",
        f"named_struct({rei_values}) AS rei",
        f"{_overflow('_rei', schemas.RECORD_MEASURES)} AS rei_overflow",
        "unidades", "externos", "internos",
    )
    docs = typed.selectExpr(
        "seq",
        "NOT coalesce(_header_ok AND NOT exists(unidades, u -> u.error) AND NOT exists(externos, p -> p.error) "
        "AND NOT exists(internos, p -> p.error), false) AS schema_error",
        "universidad_siglas", "anio", "anio_overflow", "fecha_corte", "rei", "rei_overflow",
        "unidades", "externos", "internos",
    )
    return stored(docs, "documents") if materialize else docs


def parse_submissions(raw: DataFrame) -> DataFrame:
    """Per distinct submission: schema_error and, when well formed, the
    acronym, year, cut-off date and number of units and projects."""
    docs = parse_submission_documents(raw, materialize=False)
    ok = ~F.col("schema_error")
    return docs.select(
        F.col("seq").alias("submission_seq"),
        "schema_error",
        F.when(ok, F.col("universidad_siglas")).alias("universidad_siglas"),
        F.when(ok, F.col("anio").try_cast("int")).alias("anio"),
        F.when(ok, F.col("fecha_corte")).alias("fecha_corte"),
        F.when(ok, F.size("unidades")).alias("n_unidades"),
        F.when(ok, F.size("externos")).alias("n_externos"),
        F.when(ok, F.size("internos")).alias("n_internos"),
    )


# ----------------------------------------------------------------- web forms

_JS_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_PLAIN_NUMBER = r"^\d{1,15}(\.\d{1,15})?$"
_JS_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def form_number(text: Column) -> Column:
    """Text typed in a numeric form input, read as the form reads it.

    Surrounding white space is ignored, leading zeros too, exponents are
    allowed; blank text is 0; unreadable, NaN or infinite text is 0.
    The result is a double and may be negative (callers clamp). Plain digits,
    the usual case, need none of the cleaning.
    """
    t = F.regexp_replace(text, _JS_SPACE, "")
    parsed = F.when(t == "", F.lit(0.0)).when(F.regexp_like(t, F.lit(_JS_NUMBER)), t.try_cast("double"))
    finite = parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
    plain = F.regexp_like(text, F.lit(_PLAIN_NUMBER))
    return F.when(plain, text.try_cast("double")).when(text.isNull(), F.lit(0.0)).when(finite, parsed).otherwise(F.lit(0.0))


def clean_form_number(text: Column, percent: bool = False) -> Column:
    """A cleaned, non-negative form number; the percentage is clamped to 0..100."""
    v = F.greatest(F.lit(0.0), form_number(text))
    return F.least(F.lit(100.0), v) if percent else v


def parse_form_documents(forms: DataFrame) -> DataFrame:
    """Web-form entries as documents with cleaned numbers (doubles).

    Text fields are as typed (null when absent); dates stay text, "" for an
    empty date; the unit type is kept as typed. Nothing is dropped here.
    """
    src = forms.select(
        F.col("entry_seq").alias("seq"),
        "mode",
        F.from_json("form", FORM_SCHEMA).alias("_d"),
    )
    d = F.col("_d")

    def unit(u):
        return F.struct(
            *[u[n].alias(n) for n in ("nombre", "campos_conocimiento", "area_cobertura", "tipo")],
            *[clean_form_number(u[n]).alias(n) for n in UNIT_NUMS],
        )

    def project(p):
        return F.struct(
            *[p[n].alias(n) for n in PROJECT_TEXT],
            *[clean_form_number(p[n]).alias(n) for n in PROJECT_NUMS],
            *[p[n].alias(n) for n in PROJECT_DATES],
        )

    rei = F.struct(*[
        clean_form_number(d["rei"][n], n == "pct_presupuesto_inv").alias(n) for n in schemas.RECORD_MEASURES
    ])
    return src.select(
        "seq",
        "mode",
        d["universidad_siglas"].alias("universidad_siglas"),
        d["anio"].alias("anio_text"),
        form_number(d["anio"]).alias("anio"),
        d["fecha_corte"].alias("fecha_corte_text"),
        rei.alias("rei"),
        F.transform(F.coalesce(d["unidades"], F.array()), unit).alias("unidades"),
        F.transform(F.coalesce(d["proyectos"]["externos"], F.array()), project).alias("externos"),
        F.transform(F.coalesce(d["proyectos"]["internos"], F.array()), project).alias("internos"),
    )


def clean_numbers(forms: DataFrame) -> DataFrame:
    """One row per numeric field of each form entry, with its cleaned value."""
    docs = parse_form_documents(forms.select("entry_seq", "mode", "form"))
    rei = F.array(*[
        F.struct(F.lit("rei").alias("scope"), F.lit(0).alias("position"), F.lit(n).alias("field"),
                 F.col("rei")[n].alias("value"))
        for n in schemas.RECORD_MEASURES
    ])

    def per_child(col, scope, names):
        return F.flatten(F.transform(
            F.col(col),
            lambda e, i: F.array(*[
                F.struct(F.lit(scope).alias("scope"), (i + 1).alias("position"), F.lit(n).alias("field"),
                         e[n].alias("value"))
                for n in names
            ]),
        ))

    fields = F.concat(rei, per_child("unidades", "unidad", UNIT_NUMS),
                      per_child("externos", "externo", PROJECT_NUMS),
                      per_child("internos", "interno", PROJECT_NUMS))
    return docs.select(F.col("seq").alias("entry_seq"), F.inline(fields)).select(
        "entry_seq", "scope", F.col("position").cast("int").alias("position"), "field",
        F.col("value").cast("double").alias("value"),
    )


def _blank(col: Column) -> Column:
    from claustro.functions.expr import is_blank

    return is_blank(col)


def drop_blank_children(forms: DataFrame) -> DataFrame:
    """Units and projects left per entry after removing blank names and titles."""
    docs = parse_form_documents(forms.select("entry_seq", "mode", "form"))
    return docs.select(
        F.col("seq").alias("entry_seq"),
        F.size(F.filter("unidades", lambda u: ~_blank(u["nombre"]))).alias("n_unidades"),
        F.size(F.filter("externos", lambda p: ~_blank(p["titulo"]))).alias("n_externos"),
        F.size(F.filter("internos", lambda p: ~_blank(p["titulo"]))).alias("n_internos"),
    )


def form_date(text: Column) -> Column:
    """A form date: null when empty or not a valid yyyy-mm-dd date."""
    return F.when(F.regexp_like(text, F.lit(_DATE_TEXT)), F.try_to_date(text, "yyyy-MM-dd"))


def normalize_forms(forms: DataFrame) -> DataFrame:
    """Form entries in the request shape: numeric year, null empty dates,
    unit type as a centre flag (only exactly INSTITUTO is an institute)."""
    docs = parse_form_documents(forms.select("entry_seq", "mode", "form"))
    def is_inst(u):
        return F.coalesce(u["tipo"] == F.lit("INSTITUTO"), F.lit(False))

    dates = F.concat(
        F.transform("externos", lambda p: F.array(p["fecha_inicio"], p["fecha_fin"])),
        F.transform("internos", lambda p: F.array(p["fecha_inicio"], p["fecha_fin"])),
    )
    return docs.select(
        F.col("seq").alias("entry_seq"),
        F.col("anio").try_cast("int").alias("anio"),
        form_date(F.col("fecha_corte_text")).alias("fecha_corte"),
        F.size(F.filter("unidades", lambda u: ~is_inst(u))).alias("n_centros"),
        F.size(F.filter("unidades", is_inst)).alias("n_institutos"),
        F.size(F.filter(F.flatten(dates), lambda t: form_date(t).isNull())).alias("n_fechas_nulas"),
    )
