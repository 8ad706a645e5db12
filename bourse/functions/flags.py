"""Boolean column expressions used by loads, checks and stock pools."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Finance store partitions are named by stock code: an optional 'T', six digits, a dot, capital letters.
FINANCE_CODE_PATTERN = r"\AT?[0-9]{6}\.[A-Z]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_is_open(col: Column | str) -> Column:
    """Vendor open-day flag to a boolean: '1'/'true' true, '0'/'false' false, else null.

    Text is trimmed and compared without case.
    """
    v = F.lower(F.trim(_c(col).cast("string")))
    return F.when(v.isin("1", "true"), F.lit(True)).when(v.isin("0", "false"), F.lit(False))


def is_open_text(col: Column | str) -> Column:
    """True for the open-day values '1' and 'true' exactly as the vendor writes them."""
    return _c(col).isin("1", "true")


def is_open_value(value) -> bool | None:
    """Driver-side parse of an ``is_open`` argument: 1, '1', True, 0, '0' or False."""
    if isinstance(value, bool):
        return value
    text = str(value).strip().lower()
    if text in ("1", "true"):
        return True
    if text in ("0", "false"):
        return False
    raise ValueError(f"is_open must be 1, '1', True, 0, '0' or False, got {value!r}")


def is_a_share_common(ts_code: Column | str = "ts_code", symbol: Column | str = "symbol",
                      market: Column | str = "market") -> Column:
    """Common A share: code on SH/SZ/BJ, not a B share (symbol 200/900), not a CDR."""
    code, sym, mkt = _c(ts_code), _c(symbol), _c(market)
    on_exchange = code.rlike(r"\.(SH|SZ|BJ)$")
    not_b_share = ~(sym.startswith("200") | sym.startswith("900"))
    not_cdr = ~F.upper(mkt).eqNullSafe(F.lit("CDR"))
    return F.coalesce(on_exchange & F.coalesce(not_b_share, F.lit(True)) & not_cdr, F.lit(False))


def is_one_price_limit(limit: Column | str) -> Column:
    """Locked at a price limit: open = high = low = close and ``abs(close - limit) < 0.01``."""
    lim = _c(limit)
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    flat = (o == h) & (h == lo) & (lo == c)
    return F.coalesce(flat & (F.abs(c - lim) < F.lit(0.01)), F.lit(False))


def is_valid_finance_code(col: Column | str = "ts_code") -> Column:
    """Whole-code match of the finance partition pattern; null codes are invalid."""
    return F.coalesce(_c(col).rlike(FINANCE_CODE_PATTERN), F.lit(False))


def blank_to_null(col: Column | str) -> Column:
    """Null, '' and 'None' become null; other text is kept as is."""
    c = _c(col)
    return F.when(c.isNotNull() & (c != "") & (c != "None"), c)
