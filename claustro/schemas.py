"""Declared schemas of the stored tables and the raw inputs.

Column names follow the reporting database; ids are widened to bigint.
Money is decimal(15,2), the research-budget percentage decimal(5,2) and audit
times are timestamps without time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(15, 2)
PERCENT = DecimalType(5, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


UNIVERSITIES = _struct(
    ("cat_id", LongType(), False),
    ("cat_nombre_oficial", StringType(), True),
    ("cat_siglas", StringType(), True),
    ("cat_ciudad", StringType(), True),
    ("cat_activa", BooleanType(), True),
)

# The twelve measures of an annual record, in declaration order, with the
# request field name (the column name without its rei_ prefix).
RECORD_COUNTERS = [
    "total_estudiantes",
    "total_personal_academico",
    "total_personal_phd",
    "total_personal_contratado_inv",
    "total_personal_apoyo",
]
RECORD_PROJECT_COUNTERS = [
    "num_est_pregrado_proy",
    "num_alumni_pregrado_proy",
    "num_est_posgrado_proy",
    "num_alumni_posgrado_proy",
]
RECORD_MEASURES = (
    RECORD_COUNTERS
    + ["pct_presupuesto_inv", "presupuesto_externo", "presupuesto_interno"]
    + RECORD_PROJECT_COUNTERS
)
RECORD_MEASURE_TYPES = {
    **{name: IntegerType() for name in RECORD_COUNTERS + RECORD_PROJECT_COUNTERS},
    "pct_presupuesto_inv": PERCENT,
    "presupuesto_externo": MONEY,
    "presupuesto_interno": MONEY,
}

ANNUAL_RECORDS = _struct(
    ("rei_id", LongType(), False),
    ("rei_cat_id", LongType(), True),
    ("rei_anio", IntegerType(), True),
    ("rei_fecha_corte", DateType(), True),
    *[("rei_" + name, RECORD_MEASURE_TYPES[name], True) for name in RECORD_MEASURES],
    ("rei_created_at", TimestampNTZType(), True),
    ("rei_updated_at", TimestampNTZType(), True),
)

UNIT_NUMBERS = {
    "num_personal_academico": IntegerType(),
    "num_personal_apoyo": IntegerType(),
    "presupuesto_anual": MONEY,
}

RESEARCH_UNITS = _struct(
    ("uni_id", LongType(), False),
    ("uni_rei_id", LongType(), True),
    ("uni_nombre", StringType(), True),
    ("uni_campos_conocimiento", StringType(), True),
    ("uni_area_cobertura", StringType(), True),
    ("uni_num_personal_academico", IntegerType(), True),
    ("uni_num_personal_apoyo", IntegerType(), True),
    ("uni_presupuesto_anual", MONEY, True),
    ("uni_flag_es_centro", BooleanType(), True),
    ("uni_created_at", TimestampNTZType(), True),
)

# Participant and student counters of a project, in form order.
PROJECT_COUNTERS = [
    "num_participantes_internos",
    "num_participantes_ext_nac",
    "num_participantes_ext_int",
    "num_estudiantes_pregrado",
    "num_estudiantes_posgrado",
]
PROJECT_NUMBERS = {"monto_financiamiento": MONEY, **{c: IntegerType() for c in PROJECT_COUNTERS}}

RESEARCH_PROJECTS = _struct(
    ("pry_id", LongType(), False),
    ("pry_rei_id", LongType(), True),
    ("pry_tipo", StringType(), True),
    ("pry_codigo", StringType(), True),
    ("pry_titulo", StringType(), True),
    *[("pry_" + c, IntegerType(), True) for c in PROJECT_COUNTERS],
    ("pry_fuente_financiamiento", StringType(), True),
    ("pry_monto_financiamiento", MONEY, True),
    ("pry_fecha_inicio", DateType(), True),
    ("pry_fecha_fin", DateType(), True),
    ("pry_estado", StringType(), True),
    ("pry_created_at", TimestampNTZType(), True),
)

SUBMISSIONS = _struct(
    ("submission_seq", LongType(), False),
    ("received_at", TimestampNTZType(), True),
    ("payload", StringType(), True),
)

FORM_ENTRIES = _struct(
    ("entry_seq", LongType(), False),
    ("saved_at", TimestampNTZType(), True),
    ("mode", StringType(), True),
    ("form", StringType(), True),
)

RECORD_CHANGES = _struct(
    ("change_id", LongType(), False),
    ("rei_id", LongType(), True),
    ("changed_at", TimestampNTZType(), True),
    ("column_name", StringType(), True),
    ("new_value", StringType(), True),
)

DELETION_REQUESTS = _struct(
    ("request_id", LongType(), False),
    ("rei_id", LongType(), True),
    ("requested_at", TimestampNTZType(), True),
)

DASHBOARD_REQUESTS = _struct(
    ("request_id", LongType(), False),
    ("siglas_a", StringType(), True),
    ("siglas_b", StringType(), True),
    ("anio", IntegerType(), True),
    ("requested_at", TimestampNTZType(), True),
)

UNIT_SEARCHES = _struct(
    ("search_id", LongType(), False),
    ("query_text", StringType(), True),
)

STORED_TABLES = {
    "universities": UNIVERSITIES,
    "annual_records": ANNUAL_RECORDS,
    "research_units": RESEARCH_UNITS,
    "research_projects": RESEARCH_PROJECTS,
}

INPUT_TABLES = {
    "submissions": SUBMISSIONS,
    "form_entries": FORM_ENTRIES,
    "record_changes": RECORD_CHANGES,
    "deletion_requests": DELETION_REQUESTS,
    "dashboard_requests": DASHBOARD_REQUESTS,
    "unit_searches": UNIT_SEARCHES,
}

ALL_TABLES = {**STORED_TABLES, **INPUT_TABLES}

# Text limits of the stored tables, in characters.
TEXT_LIMITS = {
    "universities": {"cat_nombre_oficial": 200, "cat_siglas": 10, "cat_ciudad": 100},
    "research_units": {"uni_nombre": 200, "uni_area_cobertura": 200},
    "research_projects": {
        "pry_codigo": 50,
        "pry_titulo": 300,
        "pry_fuente_financiamiento": 50,
        "pry_estado": 50,
    },
}

# Accepted report years of a stored annual record.
RECORD_YEAR_MIN = 2020
RECORD_YEAR_MAX = 2050

# Report years the web form accepts.
FORM_YEAR_MIN = 2015
FORM_YEAR_MAX = 2026

PROJECT_TYPES = ("externo", "interno")
UNIT_TYPES = ("CENTRO", "INSTITUTO")
DEFAULT_STATUS = "Activo"
