"""Jobs over raw submissions and web-form entries: parsing, validation,
classification and the all-or-nothing ingest into the stored tables."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro import schemas
from claustro.functions.expr import is_blank
from claustro.operators import documents, ingest, maintain, replace, summary, validate
from claustro.session import new_output_dir, stored
from claustro.sources import sinks
from claustro.sources.live import LiveTables
from claustro.sources.tables import read_input, read_stored


def _docs(spark, folder):
    """Parsed submission documents (materialised by the parser)."""
    return documents.parse_submission_documents(read_input(spark, folder, "submissions"))


def _well_formed(spark, folder):
    return _docs(spark, folder).where(~F.col("schema_error"))


def parse_submissions_job(spark: SparkSession, folder: str) -> DataFrame:
    return documents.parse_submissions(read_input(spark, folder, "submissions"))



def apply_defaults_job(spark, folder):
    """Every project of each well-formed submission with request defaults filled in."""
    docs = _well_formed(spark, folder)

    def listed(col, name):
        return docs.select("seq", F.lit(name).alias("lista"), F.posexplode(col).alias("i", "p"))

    both = listed("externos", "externos").unionByName(listed("internos", "internos"))
    return both.select(
        F.col("seq").alias("submission_seq"),
        "lista",
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("p.codigo").alias("codigo"),
        F.col("p.fuente_financiamiento").alias("fuente_financiamiento"),
        F.col("p.monto_financiamiento").try_cast(schemas.MONEY).alias("monto_financiamiento"),
        F.col("p.num_participantes_internos").try_cast("int").alias("num_participantes_internos"),
        F.col("p.fecha_inicio").alias("fecha_inicio"),
        F.col("p.estado").alias("estado"),
    )


def resolve_university_job(spark, folder):
    t = read_stored(spark, folder)
    return ingest.resolve_university(_well_formed(spark, folder), t["universities"]).select(
        F.col("seq").alias("submission_seq"), "universidad_siglas", "cat_id", "cat_activa"
    )


def _classified(spark, folder):
    t = read_stored(spark, folder)
    return ingest.classify(_docs(spark, folder), t["universities"], t["annual_records"]), t


def reject_duplicates_job(spark, folder):
    c, _ = _classified(spark, folder)
    return c.where(~F.col("schema_error") & F.col("cat_id").isNotNull()).select(
        F.col("seq").alias("submission_seq"), "cat_id", F.col("anio_key").alias("anio"),
        "otherwise_valid", "duplicate",
    )


def classify_submissions_job(spark, folder):
    c, _ = _classified(spark, folder)
    return c.select(F.col("seq").alias("submission_seq"), "status")


def filing_status_job(spark, folder, year=2025):
    """What each active university has sent for one year: filed, pending, rejected or missing."""
    c, t = _classified(spark, folder)
    return ingest.filing_status(c, t["universities"], t["annual_records"], year)


def assign_ids_job(spark, folder):
    c, t = _classified(spark, folder)
    n = F.col("n_units") + F.col("n_projects")
    return ingest.assign_ids(c, ingest.last_ids(t)).where("status = 'created'").select(
        F.col("seq").alias("submission_seq"),
        "rei_id",
        n.alias("n_children"),
        F.when(n > 0, F.col("child_base") + 1).alias("min_child_id"),
        F.when(n > 0, F.col("child_base") + n).alias("max_child_id"),
    )


def flatten_records_job(spark, folder):
    t = read_stored(spark, folder)
    docs = ingest.resolve_university(_well_formed(spark, folder), t["universities"]).where(
        F.col("cat_id").isNotNull()
    )
    return ingest.record_rows(docs).withColumnRenamed("seq", "submission_seq")


def flatten_units_job(spark, folder):
    return ingest.unit_rows(_well_formed(spark, folder)).withColumnRenamed("seq", "submission_seq")


def flatten_projects_job(spark, folder):
    return ingest.project_rows(_well_formed(spark, folder)).select(
        F.col("seq").alias("submission_seq"), "position", "pry_tipo", "pry_titulo",
        "pry_num_participantes_internos", "pry_num_participantes_ext_nac", "pry_num_participantes_ext_int",
        "pry_monto_financiamiento", "pry_fecha_fin", "pry_estado",
    )


def validate_records_job(spark, folder):
    return validate.validate_records(_docs(spark, folder))


def validate_units_job(spark, folder):
    return validate.validate_units(_docs(spark, folder))


def validate_projects_job(spark, folder):
    return validate.validate_projects(_docs(spark, folder))


def submission_staff_warnings_job(spark, folder):
    return validate.submission_staff_warnings(_docs(spark, folder))


# ------------------------------------------------------------------- ingest

def run_ingest(spark: SparkSession, docs: DataFrame, tables: dict[str, DataFrame], out_root: str,
               now: dt.datetime | None = None, form_blocked=None,
               seq_name: str = "submission_seq", last_ids: DataFrame | None = None,
               mode: str = "errorifexists", path_of=None) -> DataFrame:
    """Classify documents against the stored tables, write the created rows
    under out_root/<table> and return the outcomes written to out_root/outcomes.

    docs are stored documents, of which each output reads the columns it
    needs. last_ids, when given, is one row of ids that new ones begin after
    (by default the largest of the tables). mode "overwrite" makes a retried
    batch replace its own output, and path_of(name) places each output
    (default out_root/name).
    """
    path_of = path_of or (lambda name: f"{out_root}/{name}")
    now_col = F.lit(now or dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz")
    classified = ingest.classify(docs, tables["universities"], tables["annual_records"], form_blocked)
    with_ids = stored(ingest.assign_ids(classified, last_ids or ingest.last_ids(tables)), "documents-with-ids")
    records, units, projects = ingest.stored_rows(docs, with_ids, now_col)
    for name, df in (("annual_records", records), ("research_units", units), ("research_projects", projects)):
        sinks.write_table(name, df, path_of(name), mode=mode)
    with_ids.select(F.col("seq").alias(seq_name), "status", "rei_id").write.mode(mode).parquet(path_of("outcomes"))
    return spark.read.parquet(path_of("outcomes"))


def appended_tables(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    return {
        name: sinks.read_written(spark, name, f"{out_root}/{name}")
        for name in ("annual_records", "research_units", "research_projects")
    }


def _ingest_step(live: LiveTables, run: str, name: str, docs: Callable[[], DataFrame], **options) -> DataFrame:
    """Outcomes of one ingest into live tables, which append what it creates; a step that has finished is not repeated."""
    def work(tables: dict[str, DataFrame], path: str) -> None:
        run_ingest(live.spark, docs(), tables, path, path_of=lambda output: f"{path}/{output}" if output == "outcomes"
                   else f"{path}/added/{output}", **options)

    return live.spark.read.parquet(f"{live.step(run, name, work)}/outcomes")


def ingest_submissions_job(spark, folder, out_root: str | None = None, now=None, profile: str = "api",
                           run: str | None = None):
    """Ingest every submission into live tables; returns one outcome each.

    out_root holds the live tables. Where it has none yet they start as the
    stored tables of `folder`; otherwise the ingest continues from them, so
    running it again on the same submissions adds no rows. run names the run:
    repeating one that finished returns its outcomes.

    profile "api" applies the request schema and the stored-table rules, as
    a direct request does; "form" also applies the web form's rules V01-V16
    first, rejecting a submission that breaks any of them as form_error.
    """
    if profile not in ("api", "form"):
        raise ValueError(f"unknown profile {profile!r}")
    # Form rules are checked on readable documents only; a payload that breaks
    # the schema stays a schema_error.
    blocked = (~F.col("schema_error") & (F.size(validate.document_errors()) > 0)) if profile == "form" else None
    live = LiveTables(spark, out_root or new_output_dir(spark, "live"), folder)
    return _ingest_step(live, run or uuid.uuid4().hex, "submissions", lambda: _docs(spark, folder), now=now, form_blocked=blocked)


def refresh_summary_job(spark, folder, out_root: str | None = None, now=None):
    """Ingest pending submissions into live tables, then write the summary over all four.

    Where the live tables hold an earlier summary and have only been added to
    since, its rows still hold: only the new records are summarised.
    """
    out_root = out_root or new_output_dir(spark, "live")
    ingest_submissions_job(spark, folder, out_root, now)
    live = LiveTables(spark, out_root, folder)

    def summarise(t: dict[str, DataFrame], path: str) -> None:
        earlier = [step for step in live.steps() if step.name == "summary"]
        added = live.added_since(earlier[-1]) if earlier else None
        new = added or t
        rows = summary.university_summary(new["annual_records"], t["universities"], new["research_units"], new["research_projects"])
        if added:
            rows = spark.read.parquet(f"{earlier[-1].path}/university_summary").unionByName(rows)
        rows.write.parquet(f"{path}/university_summary")

    return spark.read.parquet(f"{live.step(uuid.uuid4().hex, 'summary', summarise)}/university_summary").drop(
        "rei_id", "rei_total_personal_academico", "rei_total_personal_phd", "rei_pct_presupuesto_inv"
    )


def replace_reports_job(spark, folder, out_root: str | None = None, now=None, run: str | None = None):
    """Let corrected reports replace stored ones in live tables; one row per replaced record.

    The three tables are written in one step, so a report is replaced whole or not at all.
    """
    live = LiveTables(spark, out_root or new_output_dir(spark, "live"), folder)
    now_col = F.lit(now or dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz")

    def corrected(t: dict[str, DataFrame], path: str) -> None:
        docs = _docs(spark, folder)
        updated, report = replace.replace_reports(docs, ingest.classify(docs, t["universities"], t["annual_records"]), t, now_col)
        for name, df in updated.items():
            sinks.write_table(name, df, f"{path}/whole/{name}", updated["annual_records"])
        report.write.parquet(f"{path}/replaced")

    return spark.read.parquet(f"{live.step(run or uuid.uuid4().hex, 'replacements', corrected)}/replaced")


def update_database_job(spark, folder, out_root: str | None = None, now=None, run: str | None = None):
    """Nightly run on live tables; returns one row per record that they hold afterwards.

    Four steps, each on the tables as the one before left them: merge the
    change feed, delete requested records, ingest submissions, ingest finished
    form entries. origin says whether a record was there before or came from a
    submission or a form entry, and source_id which one. Each step keeps its
    reports in its folder: ignored changes with a reason, and one outcome per
    submission and form entry.

    out_root holds the live tables, as in ingest_submissions_job. run names
    the run; repeating one that failed half-way goes on after its last
    finished step.
    """
    live = LiveTables(spark, out_root or new_output_dir(spark, "live"), folder)
    run = run or uuid.uuid4().hex
    changes, requests = read_input(spark, folder, "record_changes"), read_input(spark, folder, "deletion_requests")

    def change(t: dict[str, DataFrame], path: str) -> None:
        updated, ignored = maintain.apply_record_changes(t["annual_records"], changes)
        sinks.write_table("annual_records", updated, f"{path}/whole/annual_records")
        ignored.write.parquet(f"{path}/ignored_changes")
        # New ids must not be those of deleted records, nor ones that a change or request names already.
        named = changes.select("rei_id").union(requests.select("rei_id")).select("rei_id", F.lit(None).cast("bigint"))
        ingest.last_ids(t).union(named).agg(F.max("rei_id").alias("rei_id"), F.max("child_id").alias("child_id")).write.parquet(
            f"{path}/last_ids")

    def delete(t: dict[str, DataFrame], path: str) -> None:
        kept = maintain.cascade_delete(t, requests)
        for name in ("annual_records", "research_units", "research_projects"):
            sinks.write_table(name, kept[name], f"{path}/whole/{name}", kept["annual_records"])

    started = spark.read.parquet(f"{live.step(run, 'changes', change)}/last_ids")
    live.step(run, "deletions", delete)

    def last() -> DataFrame:
        both = started.union(ingest.last_ids(live.tables()))
        return both.agg(F.max("rei_id").alias("rei_id"), F.max("child_id").alias("child_id"))

    submitted = _ingest_step(live, run, "submissions", lambda: _docs(spark, folder), now=now, last_ids=last())
    entered = _ingest_step(live, run, "forms", lambda: _submitted_forms(spark, folder), now=now, last_ids=last(),
                           form_blocked=F.size("form_errors") > 0, seq_name="entry_seq")
    created = submitted.select(F.lit("submission").alias("origin"), F.col("submission_seq").alias("source_id"), "rei_id").union(
        entered.select(F.lit("form"), "entry_seq", "rei_id")).where("rei_id IS NOT NULL")
    t = live.tables()
    children = [t[name].groupBy(F.col(parent).alias("rei_id")).agg(F.count("*").alias(n)) for name, parent, n in
                (("research_units", "uni_rei_id", "n_unidades"), ("research_projects", "pry_rei_id", "n_proyectos"))]
    return (t["annual_records"].join(created, "rei_id", "left").join(children[0], "rei_id", "left").join(children[1], "rei_id", "left")
            .select(F.coalesce("origin", F.lit("stored")).alias("origin"), F.coalesce("source_id", "rei_id").alias("source_id"),
                    "rei_cat_id", "rei_anio", "rei_total_estudiantes",
                    F.coalesce("n_unidades", F.lit(0)).cast("bigint").alias("n_unidades"),
                    F.coalesce("n_proyectos", F.lit(0)).cast("bigint").alias("n_proyectos")))


# --------------------------------------------------------------- web forms

def _forms(spark, folder):
    return documents.parse_form_documents(read_input(spark, folder, "form_entries"))


def clean_numbers_job(spark, folder):
    return documents.clean_numbers(read_input(spark, folder, "form_entries"))


def drop_blank_children_job(spark, folder):
    return documents.drop_blank_children(read_input(spark, folder, "form_entries"))


def normalize_forms_job(spark, folder):
    return documents.normalize_forms(read_input(spark, folder, "form_entries"))


def validation_summary_job(spark, folder):
    return validate.validation_summary(_forms(spark, folder))


def validate_form_entries_job(spark, folder):
    return validate.validate_form_entries(_forms(spark, folder))


def _fraction(v):
    return F.coalesce(v != F.floor(v), F.lit(False))


def form_submission_documents(form_docs: DataFrame, keep_unit_type: bool = True) -> DataFrame:
    """Finished form entries converted to request documents.

    Blank units and projects are dropped, empty dates become null, the unit
    type sets the centre flag (only INSTITUTO is an institute; with
    keep_unit_type=False every unit is stored as a centre, as the legacy form
    did by dropping the type), and the request schema is applied to what the
    form would send: a fractional integer or an invalid date is a schema
    error. form_errors holds the form-rule errors of the entry before the
    conversion.
    """
    dec = "decimal(38,9)"
    d = form_docs.where(F.col("mode") == F.lit("final")).withColumn("form_errors", validate.document_errors())

    def date_of(text):
        return F.when(F.length(text) > 0, documents.form_date(text))

    def date_bad(text):
        return F.coalesce((F.length(text) > 0) & documents.form_date(text).isNull(), F.lit(False))

    def unit(u):
        ints = [u["num_personal_academico"], u["num_personal_apoyo"]]
        nums = {n: u[n].try_cast(dec) for n in documents.UNIT_NUMS}
        return F.struct(
            u["nombre"].alias("nombre"),
            F.coalesce(u["campos_conocimiento"], F.lit("")).alias("campos_conocimiento"),
            F.coalesce(u["area_cobertura"], F.lit("")).alias("area_cobertura"),
            *[nums[n].alias(n) for n in documents.UNIT_NUMS],
            u["tipo"].alias("tipo"),
            ((~F.coalesce(u["tipo"] == F.lit("INSTITUTO"), F.lit(False))) if keep_unit_type
             else F.lit(True)).alias("es_centro"),
            F.exists(F.array(*[v.isNull() for v in nums.values()]), lambda b: b).alias("overflow"),
            (_fraction(ints[0]) | _fraction(ints[1])).alias("error"),
        )

    def project(p):
        nums = {n: p[n].try_cast(dec) for n in documents.PROJECT_NUMS}
        frac = F.lit(False)
        for c in schemas.PROJECT_COUNTERS:
            frac = frac | _fraction(p[c])
        return F.struct(
            p["titulo"].alias("titulo"),
            F.coalesce(p["codigo"], F.lit("")).alias("codigo"),
            F.coalesce(p["fuente_financiamiento"], F.lit("")).alias("fuente_financiamiento"),
            F.coalesce(F.nullif(p["estado"], F.lit("")), F.lit(schemas.DEFAULT_STATUS)).alias("estado"),
            *[nums[n].alias(n) for n in documents.PROJECT_NUMS],
            date_of(p["fecha_inicio"]).alias("fecha_inicio"),
            date_of(p["fecha_fin"]).alias("fecha_fin"),
            F.exists(F.array(*[v.isNull() for v in nums.values()]), lambda b: b).alias("overflow"),
            (frac | date_bad(p["fecha_inicio"]) | date_bad(p["fecha_fin"])).alias("error"),
        )

    units = F.transform(F.filter("unidades", lambda u: ~is_blank(u["nombre"])), unit)
    ext = F.transform(F.filter("externos", lambda p: ~is_blank(p["titulo"])), project)
    inn = F.transform(F.filter("internos", lambda p: ~is_blank(p["titulo"])), project)
    rei_nums = {n: F.col("rei")[n].try_cast(dec) for n in schemas.RECORD_MEASURES}
    rei_frac = F.lit(False)
    for n in schemas.RECORD_COUNTERS + schemas.RECORD_PROJECT_COUNTERS:
        rei_frac = rei_frac | _fraction(F.col("rei")[n])
    converted = d.select(
        "seq",
        "form_errors",
        F.col("universidad_siglas"),
        F.col("anio").try_cast(dec).alias("anio"),
        F.lit(False).alias("anio_overflow"),
        date_of(F.col("fecha_corte_text")).alias("fecha_corte"),
        F.struct(*[v.alias(n) for n, v in rei_nums.items()]).alias("rei"),
        F.exists(F.array(*[v.isNull() for v in rei_nums.values()]), lambda b: b).alias("rei_overflow"),
        units.alias("unidades"),
        ext.alias("externos"),
        inn.alias("internos"),
        (_fraction(F.col("anio")) | rei_frac | date_bad(F.col("fecha_corte_text"))).alias("_header_bad"),
    )
    schema_error = (
        F.col("_header_bad") | F.col("universidad_siglas").isNull()
        | F.exists("unidades", lambda u: u["error"]) | F.exists("externos", lambda p: p["error"])
        | F.exists("internos", lambda p: p["error"])
    )
    return converted.withColumn("schema_error", schema_error).drop("_header_bad")


def _submitted_forms(spark, folder, keep_unit_type: bool = True) -> DataFrame:
    return stored(form_submission_documents(_forms(spark, folder), keep_unit_type), "form-documents")


def ingest_form_entries_job(spark, folder, out_root: str | None = None, now=None, keep_unit_type: bool = True,
                            run: str | None = None):
    """Submit finished form entries: form rules, then the ingest into live tables (see ingest_submissions_job)."""
    live = LiveTables(spark, out_root or new_output_dir(spark, "live"), folder)
    return _ingest_step(live, run or uuid.uuid4().hex, "forms", lambda: _submitted_forms(spark, folder, keep_unit_type), now=now,
                        form_blocked=F.size("form_errors") > 0, seq_name="entry_seq")
