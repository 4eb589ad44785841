"""Readers for the stored tables, one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOUBLE_COLUMNS = ("flight_days", "days_waiting", "days_to_leave")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base_dir``; NaN day counts become null."""
    df = spark.read.parquet(table_path(base_dir, name))
    return nan_to_null(df)


def nan_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN with null in double columns, so comparisons on missing values are false."""
    targets = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.DoubleType) and (columns is None or field.name in columns):
            targets.append(field.name)
    if not targets:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in targets})
