"""Jobs that match universities with each other. They compare blocks of universities in Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claustro.operators import partners
from claustro.sources.tables import read_stored


def partner_universities_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Research partners of each active university, the closest first."""
    t = read_stored(spark, folder)
    return partners.partner_universities(t["universities"], t["annual_records"], t["research_units"], k)
