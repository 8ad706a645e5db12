"""Partition inventory and per-file footer probes of a stored table.

Files are listed with the ``binaryFile`` source selecting only ``path`` and
``length`` (file contents are never read). Footers are probed inside tasks
with PyArrow, one file per row, so each file is checked on its own schema:
a merged schema would hide a column missing from one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROBE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("rows", T.LongType()),
    T.StructField("error", T.StringType()),
])


def partition_inventory(spark: SparkSession, path: str, key: str = "trade_date") -> DataFrame:
    """``(path, length, trade_date, malformed)`` for every data file under ``path``.

    ``malformed`` marks files whose folder is not ``key=YYYYMMDD``.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path).select("path", "length"))
    folder = F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1)
    value = F.regexp_extract(folder, rf"^{key}=([0-9]{{8}})$", 1)
    return files.select("path", "length", F.when(value != "", value).alias(key),
                        (value == "").alias("malformed"))


def _probe_batches(batches):
    import pandas as pd
    import pyarrow.parquet as pq
    from pyarrow import fs as pafs

    for pdf in batches:
        out = []
        for p in pdf["path"]:
            try:
                filesystem, inner = pafs.FileSystem.from_uri(p)
                with filesystem.open_input_file(inner) as handle:
                    meta = pq.ParquetFile(handle).metadata
                    cols = [meta.schema.column(i).name for i in range(meta.num_columns)]
                    out.append((p, True, cols, int(meta.num_rows), None))
            except Exception as exc:  # an unreadable file is a finding, not a failure of the run
                out.append((p, False, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=["path", "readable", "columns", "rows", "error"])


def probe_files(files: DataFrame) -> DataFrame:
    """Footer of each listed file: readable flag, column names and row count (or the error)."""
    return files.select("path").mapInPandas(_probe_batches, PROBE)


def missing_columns(spark: SparkSession, files: DataFrame, required: Sequence[str],
                    key: str = "trade_date") -> DataFrame:
    """``(trade_date, path, missing)`` for readable files lacking any of ``required``."""
    probed = probe_files(files).join(files.select("path", key), "path")
    req = F.array(*[F.lit(c) for c in required])
    return probed.where("readable").select(key, "path", F.array_except(req, F.col("columns")).alias("missing")).where(
        F.size("missing") > 0)


def unreadable_files(files: DataFrame, key: str = "trade_date") -> DataFrame:
    """``(trade_date, path, error)`` for files whose footer cannot be read."""
    probed = probe_files(files).join(files.select("path", key), "path")
    return probed.where(~F.col("readable")).select(key, "path", "error")
