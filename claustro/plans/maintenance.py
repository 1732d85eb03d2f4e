"""Jobs that write: table copies, exports, change merges, deletes, the
catalog load, the audit report, display tables and the dashboard batch.

Each writes under a new folder inside the session's shared checkpoint
folder (see claustro.session.new_output_dir) unless given one, and returns
what it reads back from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro import schemas
from claustro.operators import audit, export, maintain, reports, restore, retrieve
from claustro.session import new_output_dir, shared_dir
from claustro.sources import sinks
from claustro.sources.tables import read_input, read_stored, read_table, table_counts


def write_tables_job(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Write the four stored tables (records and children by year) and count them back."""
    out_root = out_root or new_output_dir(spark, "tables")
    sinks.write_tables(read_stored(spark, folder), out_root)
    return table_counts(sinks.read_tables_at(spark, out_root))


def export_details_job(spark, folder, out_root: str | None = None):
    """Write one JSON detail document per record, one per line of text files;
    return them read back with the record id taken from each document."""
    out_root = out_root or new_output_dir(spark, "details")
    t = read_stored(spark, folder)
    docs = export.detail_documents(t["annual_records"], t["universities"], t["research_units"],
                                   t["research_projects"])
    docs.select("json").write.text(out_root)
    text = spark.read.text(out_root)
    return text.select(F.get_json_object("value", "$.rei.rei_id").cast("bigint").alias("rei_id"),
                       F.col("value").alias("json"))


def apply_record_changes_job(spark, folder, out_root: str | None = None):
    """Merge the change feed into the records; write them and the ignored changes."""
    out_root = out_root or new_output_dir(spark, "changes")
    t = read_stored(spark, folder)
    updated, ignored = maintain.apply_record_changes(t["annual_records"], read_input(spark, folder, "record_changes"))
    sinks.write_table("annual_records", updated, f"{out_root}/annual_records")
    ignored.write.parquet(f"{out_root}/ignored_changes")
    return sinks.read_written(spark, "annual_records", f"{out_root}/annual_records")


def cascade_delete_job(spark, folder, out_root: str | None = None):
    """Delete the requested records with their children; write the three tables; count them."""
    out_root = out_root or new_output_dir(spark, "delete")
    t = read_stored(spark, folder)
    kept = maintain.cascade_delete(t, read_input(spark, folder, "deletion_requests"))
    sinks.write_table("annual_records", kept["annual_records"], f"{out_root}/annual_records")
    for name in ("research_units", "research_projects"):
        sinks.write_table(name, kept[name], f"{out_root}/{name}", kept["annual_records"])
    return table_counts({name: sinks.read_written(spark, name, f"{out_root}/{name}")
                         for name in ("annual_records", "research_units", "research_projects")})


def load_catalog_job(spark, folder, out_root: str | None = None):
    """Load the catalog from raw rows; write it and the rejected rows."""
    out_root = out_root or new_output_dir(spark, "catalog")
    catalog, rejected = maintain.load_catalog(read_table(spark, folder, "universities"))
    catalog.write.parquet(f"{out_root}/universities")
    rejected.write.parquet(f"{out_root}/rejected")
    return spark.read.schema(schemas.UNIVERSITIES).parquet(f"{out_root}/universities")


def restore_tables_job(spark, folder, out_root: str | None = None):
    """Load the unaudited tables under their declared constraints; return the rows that were not loaded.

    Writes the loaded rows of the four tables to out_root/tables and the
    rejected ones, whole and with their reason, to out_root/rejected.
    """
    out_root = out_root or new_output_dir(spark, "restored")
    loaded, rejected = restore.restore_tables(read_stored(spark, folder))
    sinks.write_tables(loaded, f"{out_root}/tables")
    found = []
    for name, rows in rejected.items():
        rows.write.parquet(f"{out_root}/rejected/{name}")
        found.append(rows.select(F.lit(name).alias("table_name"), F.col(audit.ID_COLUMN[name]).alias("row_id"), "reason"))
    return reduce(DataFrame.union, found)


def audit_tables_job(spark, folder, out_root: str | None = None):
    """Run the three audits, write their detailed rows, return counts per table and rule."""
    out_root = out_root or new_output_dir(spark, "audit")
    t = read_stored(spark, folder)
    audit.check_constraints(t).write.parquet(f"{out_root}/check_constraints")
    audit.check_unique(t).write.parquet(f"{out_root}/check_unique")
    audit.check_foreign_keys(t).write.parquet(f"{out_root}/check_foreign_keys")
    return audit.audit_counts(
        spark.read.parquet(f"{out_root}/check_constraints"),
        spark.read.parquet(f"{out_root}/check_unique"),
        spark.read.parquet(f"{out_root}/check_foreign_keys"),
    )


FORMAT_SCHEMA = ("request_id bigint, rank int, label_display string, tipo_display string, "
                 "titulo_display string, estado_display string, monto_display string")


def format_report_job(spark, folder, out_root: str | None = None):
    """Render the top-project lists as display text and write them as JSON text files."""
    out_root = out_root or new_output_dir(spark, "top-report")
    t = read_stored(spark, folder)
    table = reports.format_report(read_input(spark, folder, "dashboard_requests"), t["universities"],
                                  t["annual_records"], t["research_projects"])
    table.write.option("ignoreNullFields", "false").json(out_root)
    return spark.read.schema(FORMAT_SCHEMA).json(out_root)


def dashboard_reports_job(spark, folder, out_root: str | None = None):
    """Serve every logged dashboard request at once.

    Writes, under out_root, one table per dashboard panel (headline figures,
    staff donut, PhD share / bars / project mix, unit table, top-five list),
    each keyed by request_id, and returns one row per request saying what
    was served.
    """
    out_root = out_root or new_output_dir(spark, "dashboard")
    t = read_stored(spark, folder)
    req = read_input(spark, folder, "dashboard_requests")
    cat, rec, uni, pry = t["universities"], t["annual_records"], t["research_units"], t["research_projects"]
    # Every panel starts from the same resolution of requests to records;
    # it is computed once and checkpointed to the shared folder.
    shared_dir(spark)
    sides = retrieve.resolve_sides(req, cat, rec).checkpoint()
    panels = {
        "kpis": reports.compare_universities(req, cat, rec, uni, pry, sides=sides),
        "staff": reports.compare_staff_distribution(req, cat, rec, sides=sides),
        "shares": reports.compare_shares(req, cat, rec, pry, sides=sides),
        "units": reports.combined_units(req, cat, rec, uni, sides=sides),
        "top_projects": reports.format_report(req, cat, rec, pry, sides=sides),
    }
    for name, df in panels.items():
        df.write.parquet(f"{out_root}/{name}")
    kpis = spark.read.parquet(f"{out_root}/kpis")
    units = spark.read.parquet(f"{out_root}/units").groupBy("request_id").agg(F.count(F.lit(1)).alias("n_unit_rows"))
    top = spark.read.parquet(f"{out_root}/top_projects").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_top_projects")
    )
    return (
        kpis.select("request_id", "anio", "siglas_a", "siglas_b", "no_data")
        .join(units, "request_id", "left")
        .join(top, "request_id", "left")
        .select(
            "request_id", "anio", "siglas_a", "siglas_b", "no_data",
            F.coalesce("n_unit_rows", F.lit(0)).cast("bigint").alias("n_unit_rows"),
            F.coalesce("n_top_projects", F.lit(0)).cast("bigint").alias("n_top_projects"),
        )
    )
