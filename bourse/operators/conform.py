"""Bring rows to declared column types and set aside those that don't fit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.dates import normalise_date

# The declared type of dates that are kept as ``YYYYMMDD`` text.
DAY = "day"


def _typed(column: str, kind: str) -> Column:
    text = F.trim(F.col(column).cast("string"))
    filled = F.when(text != "", text)
    return normalise_date(filled) if kind == DAY else F.col(column) if kind == "string" else filled.try_cast(kind)


def _unreadable(column: str, kind: str) -> Column:
    """The column's name and text if it holds something that its type can't."""
    text = F.col(column).cast("string")
    return F.when((F.trim(text) != "") & _typed(column, kind).isNull(), F.struct(
        F.lit(column).alias("column"), text.alias("value")))


def typed_rows(rows: DataFrame, declared: Mapping[str, str], report: str = "unreadable") -> DataFrame:
    """Declared columns in their order and types, then undeclared ones as they are, then ``unreadable``.

    A missing column becomes a typed null, and so does blank text in a typed one. ``unreadable`` lists the (column, value)
    pairs that a type can't hold; their columns are null. ``report`` gives this list another name.
    """
    present = [name for name in declared if name in rows.columns]
    columns = [(_typed(name, kind) if name in present else F.lit(None).cast("string" if kind == DAY else kind)).alias(name)
               for name, kind in declared.items()]
    extra = [F.col(name) for name in rows.columns if name not in declared]
    checks = [_unreadable(name, declared[name]) for name in present if declared[name] != "string"]
    found = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<struct<column: string, value: string>>")
    return rows.select(*columns, *extra, found.alias(report))
