"""Date expressions over ``YYYYMMDD`` text.

Dates stay compact text at the edges (they sort and compare as text) and
become ``DateType`` only for arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT = "yyyyMMdd"
DASHED = "yyyy-MM-dd"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str) -> Column:
    """Compact ``YYYYMMDD`` or dashed ``YYYY-MM-DD`` text to a date; anything else is null."""
    c = _c(col)
    return (
        F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, COMPACT))
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, DASHED))
    )


def compact(col: Column | str) -> Column:
    """A date column as ``YYYYMMDD`` text."""
    return F.date_format(_c(col), COMPACT)


def normalise_date(col: Column | str) -> Column:
    """Date, dashed or compact text to ``YYYYMMDD``; unparseable values become null."""
    c = _c(col)
    return compact(parse_date(c))


def normalise_any_date(col: Column | str, data_type: str) -> Column:
    """Normalise a date column that may be stored as DATE, timestamp or text."""
    c = _c(col)
    if data_type in ("date", "timestamp", "timestamp_ntz"):
        return F.date_format(c, COMPACT)
    return normalise_date(c)


def to_date(col: Column | str) -> Column:
    """``YYYYMMDD`` text to a date (null when malformed)."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, COMPACT))


def add_days(col: Column | str, n: int | Column) -> Column:
    """Day arithmetic on compact dates."""
    return compact(F.date_add(to_date(col), n))


def day_of(ts: Column | str) -> Column:
    """The calendar day of a timestamp as ``YYYYMMDD``."""
    return F.date_format(_c(ts), COMPACT)


def check_compact(value: str | None, name: str) -> str | None:
    """Validate a ``YYYYMMDD`` argument on the driver; raise on a bad value."""
    if value is None:
        return None
    import datetime as _dt

    text = str(value)
    if len(text) != 8 or not text.isdigit():
        raise ValueError(f"{name} must be YYYYMMDD, got {value!r}")
    try:
        _dt.datetime.strptime(text, "%Y%m%d")
    except ValueError as exc:
        raise ValueError(f"{name} is not a calendar date: {value!r}") from exc
    return text


def shift_compact(value: str, days: int) -> str:
    """Driver-side day arithmetic for arguments."""
    import datetime as _dt

    d = _dt.datetime.strptime(value, "%Y%m%d").date() + _dt.timedelta(days=days)
    return d.strftime("%Y%m%d")
