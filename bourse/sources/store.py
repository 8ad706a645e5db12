"""The lake: partitioned Parquet tables and the append-only load ledger.

Tables are partitioned on their real key columns (``trade_date``,
``exchange``, ``index_code``...), so a filter on those columns prunes whole
folders. Writes replace only the partitions present in the written rows
(dynamic overwrite). The ledger records what has been loaded; it is written
after the data, so a stop between the two leaves a day that the next run
simply writes again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite",
                     large: bool = False) -> None:
    """Write rows into ``path`` partitioned by ``partition_by``.

    With ``mode='overwrite'`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite); others are left alone. Rows are clustered by
    the partition columns first so each task writes few files. ``large`` is for
    tables whose partitions can outgrow a task: Spark then splits these, and
    joins small ones. Otherwise the number of tasks is fixed, since Spark would
    join many tiny partitions in one task, which creates their files one by one.
    """
    cols = list(partition_by)
    keys = [F.col(c) for c in cols]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        (df.hint("rebalance", *keys) if large else df.repartition(tasks, *keys))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned snapshot table whole."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a lake table with its declared schema; an absent table is an empty frame."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_open(spark: SparkSession, path: str, text_keys: Sequence[str] = ("trade_date",)) -> DataFrame:
    """Read a lake table with every column that any of its files holds.

    Partition keys named in ``text_keys`` stay text, whatever the session infers from folder names.
    """
    reader = spark.read.option("basePath", path).option("mergeSchema", True)
    found = reader.parquet(path).schema
    return reader.schema(T.StructType([
        T.StructField(f.name, T.StringType() if f.name in text_keys else f.dataType) for f in found])).parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LEDGER)


def append_ledger(spark: SparkSession, path: str, entries: DataFrame) -> None:
    """Append ``(table_name, day, n_rows, status)`` rows, stamped with the time of recording."""
    rows = entries.select(
        F.col("table_name").cast("string"), F.col("day").cast("string"), F.col("n_rows").cast("long"),
        F.col("status").cast("string"), F.current_timestamp().alias("recorded_at"),
    )
    rows.write.mode("append").partitionBy("table_name").parquet(path)


def latest_ledger(ledger: DataFrame) -> DataFrame:
    """Latest state per (table_name, day): the most recently recorded entry."""
    return ledger.groupBy("table_name", "day").agg(
        F.max_by(F.struct("n_rows", "status"), "recorded_at").alias("s")
    ).select("table_name", "day", "s.n_rows", "s.status")
