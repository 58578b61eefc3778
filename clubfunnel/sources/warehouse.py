"""Typed reads of the warehouse extract.

Each table is one Parquet dataset named ``<table>.parquet`` under a folder. Reads are checked
against the declared schema before any work starts, and narrowed to the declared columns, so a
renamed or retyped column fails the job at once rather than producing wrong figures later.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubfunnel.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one warehouse table, checked against and narrowed to its declared schema."""
    declared = SOURCE_SCHEMAS[name]
    df = spark.read.parquet(table_path(path, name))
    check_schema(df, declared, name)
    return df.select(*declared.fieldNames())


@dataclass(frozen=True)
class Sources:
    """The eleven warehouse tables the funnel reads."""

    club: DataFrame
    gym_member: DataFrame
    appointment: DataFrame
    attendance: DataFrame
    agreement: DataFrame
    agreement_party: DataFrame
    pt_invoice: DataFrame
    agreement_type: DataFrame
    agreement_status: DataFrame
    date_detail: DataFrame
    task_run: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def warehouse_sources(spark: SparkSession, path: str) -> Sources:
    """Typed reads of all eleven tables under ``path``; fails on any schema mismatch."""
    return Sources(**{name: read_table(spark, path, name) for name in SOURCE_TABLES})


def source_row_counts(sources: Sources) -> DataFrame:
    """One row per table: its name and stored row count, repeated rows included.

    A single job: the per-table counts are unioned, and Parquet answers them from footers.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)
