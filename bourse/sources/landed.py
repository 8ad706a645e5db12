"""Readers for landed vendor rows.

Every table is read with its declared schema (no inference), and NaN in
double columns becomes null, so that downstream rules see one kind of
missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse import catalog


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def table_path(root: str, table: str) -> str:
    """Location of a landed table under ``root``: a Parquet file or folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, root: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one landed table with its declared schema, NaN turned into null."""
    schema = schema or catalog.LANDED[table]
    return nan_to_null(spark.read.schema(schema).parquet(table_path(root, table)))


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one landed table as stored, with the file's own schema."""
    return spark.read.parquet(table_path(root, table))
