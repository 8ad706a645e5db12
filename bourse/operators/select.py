"""Filtered, ordered, paged reads: the shape of every table query.

Arguments are validated on the Spark driver; the read itself is one lazy plan
``scan -> where -> orderBy -> offset -> limit -> select``. Filters on the date
column are plain comparisons so that they reach the Parquet scan (and prune
partitions when the table is partitioned on that column).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.dates import check_compact


def parse_list(value) -> list[str] | None:
    """A list, tuple or comma text (items trimmed) as a list; None stays None."""
    if value is None:
        return None
    if isinstance(value, str):
        items = [v.strip() for v in value.split(",")]
        return [v for v in items if v]
    return [str(v) for v in value]


def parse_fields(fields, allowed: Sequence[str]) -> list[str]:
    """Chosen columns in the caller's order; default all; an unknown name raises."""
    names = parse_list(fields)
    if not names:
        return list(allowed)
    unknown = [n for n in names if n not in allowed]
    if unknown:
        raise ValueError(f"unknown fields: {', '.join(unknown)}")
    return names


def date_filter(column: str, trade_date=None, start_date=None, end_date=None,
                require_bound: bool = False) -> Column | None:
    """One day, or an inclusive range with either end open.

    Mixing a day with a range, a reversed range, a malformed date, or (when
    ``require_bound``) no bound at all raises.
    """
    trade_date = check_compact(trade_date, column)
    start_date = check_compact(start_date, "start_date")
    end_date = check_compact(end_date, "end_date")
    if trade_date is not None and (start_date is not None or end_date is not None):
        raise ValueError(f"give either {column} or a start_date/end_date range, not both")
    if start_date is not None and end_date is not None and start_date > end_date:
        raise ValueError("start_date is after end_date")
    if trade_date is None and start_date is None and end_date is None:
        if require_bound:
            raise ValueError(f"a {column} or a start_date/end_date bound is required")
        return None
    c = F.col(column)
    if trade_date is not None:
        return c == F.lit(trade_date)
    cond = None
    if start_date is not None:
        cond = c >= F.lit(start_date)
    if end_date is not None:
        hi = c <= F.lit(end_date)
        cond = hi if cond is None else cond & hi
    return cond


def and_all(conds: Iterable[Column | None]) -> Column | None:
    out = None
    for c in conds:
        if c is None:
            continue
        out = c if out is None else out & c
    return out


def eq_filters(allowed: Sequence[str], **values) -> Column | None:
    """Equality on known columns, ANDed; None values are skipped."""
    conds = []
    for name, v in values.items():
        if v is None:
            continue
        if name not in allowed:
            raise ValueError(f"unknown filter column: {name}")
        conds.append(F.col(name) == F.lit(v))
    return and_all(conds)


def in_filter(column: str, values) -> Column | None:
    items = parse_list(values)
    if items is None:
        return None
    return F.col(column).isin(items)


def sort_columns(order_by, allowed: Sequence[str]) -> list[Column]:
    """Sort keys with nulls last in both directions.

    ``order_by`` is a list (or comma text) of ``"col"`` / ``"col desc"``.
    """
    keys = []
    for item in parse_list(order_by) or []:
        parts = item.split()
        name = parts[0]
        if name not in allowed:
            raise ValueError(f"unknown order column: {name}")
        desc = len(parts) > 1 and parts[1].lower() == "desc"
        keys.append(F.col(name).desc_nulls_last() if desc else F.col(name).asc_nulls_last())
    return keys


def check_paging(offset, limit) -> None:
    for name, v in (("offset", offset), ("limit", limit)):
        if v is not None and int(v) < 0:
            raise ValueError(f"{name} must not be negative")


def order_page(df: DataFrame, order_by, allowed: Sequence[str], offset=None, limit=None) -> DataFrame:
    """Sort (nulls last) and page; keys need not be among the returned columns."""
    check_paging(offset, limit)
    keys = sort_columns(order_by, allowed)
    if keys:
        df = df.orderBy(*keys)
    if offset:
        df = df.offset(int(offset))
    if limit is not None:
        df = df.limit(int(limit))
    return df


def spec_read(df: DataFrame, allowed: Sequence[str], where: Column | None, order_by, fields,
              offset=None, limit=None) -> DataFrame:
    """``where -> orderBy -> offset -> limit -> select`` over one table."""
    cols = parse_fields(fields, allowed)
    if where is not None:
        df = df.where(where)
    df = order_page(df, order_by, list(df.columns), offset, limit)
    return df.select(*cols)
