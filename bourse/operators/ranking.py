"""Cross-sectional ranks per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bottom_cut(df: DataFrame, value: str, pct: float, by: str = "trade_date", tie: str = "ts_code",
               rank_name: str = "cap_rank", n_name: str = "n", flag: str = "in_bottom") -> DataFrame:
    """Rank rows with a non-null ``value`` per ``by`` ascending (ties by ``tie``); flag ``rank <= floor(n * pct)``.

    Rows with a null value are dropped. The rank is 1-based with no gaps.
    """
    rows = df.where(F.col(value).isNotNull())
    w = Window.partitionBy(by).orderBy(F.col(value).asc(), F.col(tie).asc())
    ranked = rows.select("*", F.row_number().over(w).cast("long").alias(rank_name),
                         F.count(F.lit(1)).over(Window.partitionBy(by)).alias(n_name))
    cut = F.floor(F.col(n_name) * F.lit(pct))
    return ranked.withColumn(flag, F.col(rank_name) <= cut)
