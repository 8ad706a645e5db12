"""Streaming adjusted-return monitor with keyed state per stock.

Each stock's state is its last trade date and adjusted close. Rows arrive in
trade-date order, one or more days per micro-batch; within a batch a stock's
rows are sorted by date, rows not newer than the state are ignored, and a
move beyond the threshold against the previous valid close is emitted. The
state lives in the checkpoint, so a restart resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from bourse.plans.adjust import latest_bars
from bourse.session import fresh_dir
from bourse.sources.landed import read_landed

INPUT = T.StructType([T.StructField("ts_code", T.StringType()), T.StructField("trade_date", T.StringType()),
                      T.StructField("adj_close", T.DoubleType())])
OUTPUT = T.StructType([
    T.StructField("ts_code", T.StringType()), T.StructField("trade_date", T.StringType()),
    T.StructField("prev_trade_date", T.StringType()), T.StructField("adj_close", T.DoubleType()),
    T.StructField("prev_adj_close", T.DoubleType()), T.StructField("ret", T.DoubleType()),
])
STATE = T.StructType([T.StructField("last_date", T.StringType()), T.StructField("last_close", T.DoubleType())])
THRESHOLD = 0.35


def adjusted_closes(bars: DataFrame, adj_factor: DataFrame) -> DataFrame:
    """Valid adjusted closes: bars joined to factors, ``.BJ`` codes and non-positive values removed."""
    b = latest_bars(bars).select("ts_code", "trade_date", "close")
    f = adj_factor.groupBy("ts_code", "trade_date").agg(F.max("adj_factor").alias("adj_factor"))
    rows = b.join(f, ["ts_code", "trade_date"]).where(~F.col("ts_code").endswith(".BJ"))
    rows = rows.select("ts_code", "trade_date", (F.col("close") * F.col("adj_factor")).alias("adj_close"))
    return rows.where(F.col("adj_close") > 0)


def _monitor(threshold: float):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        last_date, last_close = state.get if state.exists else (None, None)
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("trade_date")
        out = []
        for row in pdf.itertuples(index=False):
            if last_date is not None and row.trade_date <= last_date:
                continue
            if last_close is not None:
                ret = row.adj_close / last_close - 1.0
                if abs(ret) > threshold:
                    out.append((row.ts_code, row.trade_date, last_date, row.adj_close, last_close, round(ret, 6)))
            last_date, last_close = row.trade_date, row.adj_close
        state.update((last_date, last_close))
        yield pd.DataFrame(out, columns=[f.name for f in OUTPUT.fields])

    return step


def stream_return_monitor(spark: SparkSession, landed: str, out_dir: str, checkpoint: str,
                          threshold: float = THRESHOLD, max_files: int | None = 1) -> str:
    """Run the monitor over a folder of ``(ts_code, trade_date, adj_close)`` files; jumps go to ``out_dir``."""
    reader = spark.readStream.schema(INPUT)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(landed)
    jumps = rows.groupBy("ts_code").applyInPandasWithState(
        _monitor(threshold), OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)
    query = (jumps.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return out_dir


def write_day_files(closes: DataFrame, folder: str, period: str = "month") -> None:
    """Deliver adjusted closes as one file folder per period, written in date order."""
    length = 6 if period == "month" else 8
    periods = [r[0] for r in closes.select(F.substring("trade_date", 1, length)).distinct().orderBy(1).collect()]
    for p in periods:
        closes.where(F.substring("trade_date", 1, length) == p).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part-{p}")


def return_monitor_stream_job(spark: SparkSession, source_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Monitor the landed bars and factors delivered month by month; the emitted jumps."""
    lake = fresh_dir(spark, "return-monitor")
    closes = adjusted_closes(read_landed(spark, source_dir, "daily_kline"), read_landed(spark, source_dir, "adj_factor"))
    write_day_files(closes, f"{lake}/landed")
    out = stream_return_monitor(spark, f"{lake}/landed/*", f"{lake}/jumps", f"{lake}/_checkpoint", threshold)
    return spark.read.schema(OUTPUT).parquet(out)
