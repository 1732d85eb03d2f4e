"""claustro: annual research reports of universities, processed with Spark.

The package cleans and validates nested report submissions (in batches or as a
stream), loads them into the university, annual-record, research-unit and
research-project tables, audits those tables, and computes the summaries,
staffing and budget indicators, side-by-side comparisons, unit search and
top-project rankings that the reporting dashboard shows.

Every job is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst plans it and the executors run it.
"""

__all__ = ["session", "schemas"]
