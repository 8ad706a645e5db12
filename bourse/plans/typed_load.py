"""Load landed statement rows in their declared types and quarantine rows that don't fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse import catalog
from bourse.operators.conform import DAY, typed_rows
from bourse.session import fresh_dir
from bourse.sources import store
from bourse.sources.feeds import STATEMENT_TABLES
from bourse.sources.landed import nan_to_null, read_raw

_DAYS = ("ann_date", "f_ann_date", "end_date", "record_date", "ex_date", "pre_date", "actual_date", "win_start", "win_end")
_TEXTS = ("api", "ts_code", "report_type", "comp_type", "end_type", "update_flag", "div_proc", "type", "summary",
          "perf_summary", "audit_result", "audit_agency", "bz_item", "bz_code", "curr_type")
_NUMBERS = (*catalog.INCOME_NUMBER_COLUMNS,
            "money_cap", "accounts_receiv", "inventories", "total_cur_assets", "fix_assets", "goodwill", "total_assets",
            "total_cur_liab", "total_liab", "minority_int", "total_hldr_eqy_exc_min_int", "net_profit", "n_cashflow_act",
            "n_cashflow_inv_act", "n_cash_flows_fnc_act", "free_cashflow", "stk_div", "cash_div", "cash_div_tax",
            "base_share", "p_change_min", "p_change_max", "net_profit_min", "net_profit_max", "yoy_net_profit", "eps",
            "dt_eps", "roe", "roa", "grossprofit_margin", "debt_to_assets", "bps", "audit_fees", "bz_sales", "bz_profit",
            "bz_cost")

# Every column that a statement table declares, with its type.
STATEMENT_TYPES = {**dict.fromkeys(_TEXTS, "string"), **dict.fromkeys(_DAYS, DAY), "fetched_at": "timestamp",
                   **dict.fromkeys(_NUMBERS, "double")}


def load_typed(rows: DataFrame, declared: dict[str, str], path: str, partition_by: str) -> DataFrame:
    """Write rows in declared types under ``rows`` and the others, as landed, under ``quarantine``; the written rows.

    A quarantined row has its fitting values, and its ``unreadable`` column names each value that didn't fit.
    """
    typed = typed_rows(rows, declared)
    fits = F.size("unreadable") == 0
    store.write_partitions(typed.where(fits).drop("unreadable"), f"{path}/rows", [partition_by], large=True)
    typed.where(~fits).write.parquet(f"{path}/quarantine")
    return store.read_open(rows.sparkSession, f"{path}/rows", [partition_by])


def finance_typed_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed rows of all ten statement tables in their declared types; the stored rows."""
    feed = read_raw(spark, source_dir, "report_feed").where(F.col("api").isin(*STATEMENT_TABLES))
    statements = feed.select(*[name for name in feed.columns if name in STATEMENT_TYPES])
    income = read_raw(spark, source_dir, "income").withColumn("api", F.lit("income"))
    rows = nan_to_null(income.unionByName(statements, allowMissingColumns=True))
    return load_typed(rows, STATEMENT_TYPES, fresh_dir(spark, "typed-statements"), "api")
