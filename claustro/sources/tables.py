"""Typed scans of the stored tables and raw inputs.

Each table is read with its declared schema, so no job ever infers types from
data. Before scanning, the file schema is compared with the declared one and
a mismatch fails the read: a report must not silently run on columns of the
wrong type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro import schemas


class SchemaMismatch(ValueError):
    """A table's files do not carry the declared column types."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _check_schema(found, declared, path: str) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {found_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


_VERIFIED: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, folder: str, name: str, verify: bool = True) -> DataFrame:
    """Scan one table with its declared schema.

    verify compares the Parquet footer schema with the declared one first
    (once per path and session); the footer read touches no row data.
    """
    declared = schemas.ALL_TABLES[name]
    path = table_path(folder, name)
    key = (spark.sparkContext.applicationId, path)
    if verify and key not in _VERIFIED:
        _check_schema(spark.read.parquet(path).schema, declared, path)
        _VERIFIED.add(key)
    return spark.read.schema(declared).parquet(path)


def read_stored(spark: SparkSession, folder: str, verify: bool = True) -> dict[str, DataFrame]:
    """The four stored tables, keyed by name."""
    return {name: read_table(spark, folder, name, verify) for name in schemas.STORED_TABLES}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw input table (submissions, form entries, logs)."""
    return read_table(spark, folder, name)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table as one DataFrame (table_name, row_count).

    The per-table counts are global aggregates, each a tiny partial-aggregate
    job, unioned into one result.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scan of the four stored tables; returns each table's row count.

    Every row counts, repeated or not; nothing is filtered or repaired. A file
    whose schema differs from the declared one raises SchemaMismatch.
    """
    for name in schemas.STORED_TABLES:
        _check_schema(spark.read.parquet(table_path(folder, name)).schema, schemas.STORED_TABLES[name],
                      table_path(folder, name))
    return table_counts(read_stored(spark, folder, verify=False))
