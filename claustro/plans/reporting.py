"""Jobs over the stored tables: summaries, reports, retrieval and audits.

Every function takes (spark, folder) where folder holds one Parquet table per
name, and returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.operators import audit, history, overviews, reports, retrieve, search, summary
from claustro.sources.tables import read_input, read_stored, read_tables


def _t(spark: SparkSession, folder: str):
    t = read_stored(spark, folder)
    return t["universities"], t["annual_records"], t["research_units"], t["research_projects"]


def read_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_tables(spark, folder)


def university_summary_job(spark, folder):
    cat, rec, uni, pry = _t(spark, folder)
    return summary.university_summary(rec, cat, uni, pry)


def _runs(results) -> DataFrame:
    """Results of several runs in one table, with the number of the run."""
    return reduce(DataFrame.unionByName, [df.select(F.lit(i).alias("run"), "*") for i, df in enumerate(results, 1)])


def university_summary_filtered_job(spark, folder, filters=(("UPUQTDX", 2024), (None, 2024), ("UPUQTDX", None))):
    """The summary for each (acronym, year) filter, numbered by run."""
    cat, rec, uni, pry = _t(spark, folder)
    return _runs(summary.university_summary(rec, cat, uni, pry, siglas, anio) for siglas, anio in filters)


def funding_source_totals_job(spark, folder):
    _, rec, _, pry = _t(spark, folder)
    return overviews.funding_source_totals(rec, pry)


def national_totals_job(spark, folder):
    cat, rec, uni, pry = _t(spark, folder)
    return overviews.national_totals(rec, cat, uni, pry)


def yearly_trends_job(spark, folder):
    cat, rec, _, pry = _t(spark, folder)
    return overviews.yearly_trends(rec, cat, pry)


def knowledge_fields_job(spark, folder):
    cat, rec, uni, _ = _t(spark, folder)
    return overviews.knowledge_fields(rec, cat, uni)


def university_summary_fanout_job(spark, folder):
    cat, rec, uni, pry = _t(spark, folder)
    return summary.university_summary_fanout(rec, cat, uni, pry)


def unit_type_counts_job(spark, folder):
    _, rec, uni, _ = _t(spark, folder)
    return summary.unit_type_counts(rec, uni)


def project_type_counts_job(spark, folder):
    _, rec, _, pry = _t(spark, folder)
    return summary.project_type_counts(rec, pry)


def participant_totals_job(spark, folder):
    _, rec, _, pry = _t(spark, folder)
    return summary.participant_totals(rec, pry)


def record_kpis_job(spark, folder):
    _, rec, uni, pry = _t(spark, folder)
    return summary.record_kpis(rec, uni, pry)


def phd_share_job(spark, folder):
    return reports.phd_share(_t(spark, folder)[1])


def staff_distribution_job(spark, folder):
    return reports.staff_distribution(_t(spark, folder)[1])


def budget_comparison_job(spark, folder):
    return reports.budget_comparison(_t(spark, folder)[1])


def project_mix_job(spark, folder):
    _, rec, _, pry = _t(spark, folder)
    return reports.project_mix(rec, pry)


def active_universities_job(spark, folder):
    return retrieve.active_universities(_t(spark, folder)[0])


def universities_by_acronym_job(spark, folder):
    return retrieve.universities_by_acronym(_t(spark, folder)[0])


def list_records_job(spark, folder, siglas=None, anio=None):
    cat, rec, _, _ = _t(spark, folder)
    return retrieve.list_records(rec, cat, siglas, anio)


def list_records_filtered_job(spark, folder, filters=(("UPUQTDX", 2024), ("", 2024), ("UPUQTDX", None), (None, 0), ("upuqtdx", None))):
    """The record list for each (acronym, year) filter, numbered by run."""
    return _runs(list_records_job(spark, folder, siglas, anio) for siglas, anio in filters)


def latest_record_job(spark, folder):
    cat, rec, _, _ = _t(spark, folder)
    return retrieve.latest_record(rec, cat)


def record_details_job(spark, folder):
    cat, rec, uni, pry = _t(spark, folder)
    return retrieve.record_details(rec, cat, uni, pry)


def _requests(spark, folder):
    return read_input(spark, folder, "dashboard_requests")


def select_pairs_job(spark, folder):
    cat, rec, _, _ = _t(spark, folder)
    return retrieve.select_pairs(_requests(spark, folder), cat, rec)


def compare_universities_job(spark, folder):
    cat, rec, uni, pry = _t(spark, folder)
    return reports.compare_universities(_requests(spark, folder), cat, rec, uni, pry)


def combined_units_job(spark, folder):
    cat, rec, uni, _ = _t(spark, folder)
    return reports.combined_units(_requests(spark, folder), cat, rec, uni)


def top_projects_job(spark, folder):
    cat, rec, _, pry = _t(spark, folder)
    return reports.top_projects(_requests(spark, folder), cat, rec, pry)


def compare_staff_distribution_job(spark, folder):
    cat, rec, _, _ = _t(spark, folder)
    return reports.compare_staff_distribution(_requests(spark, folder), cat, rec)


def compare_shares_job(spark, folder):
    cat, rec, _, pry = _t(spark, folder)
    return reports.compare_shares(_requests(spark, folder), cat, rec, pry)


def summary_lookup_job(spark, folder):
    cat, rec, uni, pry = _t(spark, folder)
    return reports.summary_lookup(_requests(spark, folder), cat, rec, uni, pry)


def search_units_job(spark, folder):
    cat, rec, uni, _ = _t(spark, folder)
    return search.search_units(read_input(spark, folder, "unit_searches"), uni, rec, cat)


def sort_units_job(spark, folder, key="uni_nombre", direction="asc"):
    return reports.sort_units(_t(spark, folder)[2], key, direction)


def sort_units_numeric_job(spark, folder):
    """Units by support staff, the most first."""
    return sort_units_job(spark, folder, "uni_num_personal_apoyo", "desc")


def unit_table_job(spark, folder, query=" INVESTIGACIÓN ", key="uni_presupuesto_anual", direction="desc"):
    cat, rec, uni, _ = _t(spark, folder)
    return reports.unit_table(_requests(spark, folder), cat, rec, uni, query, key, direction)


def _tables(spark, folder):
    return read_stored(spark, folder)


def check_constraints_job(spark, folder):
    return audit.check_constraints(_tables(spark, folder))


def check_unique_job(spark, folder):
    return audit.check_unique(_tables(spark, folder))


def check_foreign_keys_job(spark, folder):
    return audit.check_foreign_keys(_tables(spark, folder))


def staff_overallocation_job(spark, folder):
    _, rec, uni, _ = _t(spark, folder)
    return audit.staff_overallocation(rec, uni)


def record_versions_job(spark, folder):
    return history.record_versions(_tables(spark, folder)["annual_records"], read_input(spark, folder, "record_changes"))


def unit_register_job(spark, folder):
    cat, rec, uni, _ = _t(spark, folder)
    return history.unit_register(cat, rec, uni)


def funding_calendar_job(spark, folder):
    cat, rec, _, pry = _t(spark, folder)
    return history.funding_calendar(cat, rec, pry)


def suspicious_figures_job(spark, folder, factor=10):
    cat, rec, _, _ = _t(spark, folder)
    return history.suspicious_figures(cat, rec, factor)
