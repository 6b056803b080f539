"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def symbol_from_path(path) -> Column:
    """Symbol named by a per-symbol file: the last path segment without a final '.csv'.

    Case and punctuation are kept, so 'raw/hist/AB-C.csv' gives 'AB-C' and
    'raw/hist/ABCD=.csv' gives 'ABCD='.
    """
    last = F.regexp_extract(col_of(path), r"([^/]*)$", 1)
    return F.regexp_replace(last, r"\.csv$", "")


def month_end(d) -> Column:
    """Last day of the month of a date (the monthly bucket of the market reports)."""
    return F.last_day(col_of(d))


def fiscal_year(ts) -> Column:
    """Fiscal year starting 1 July: the calendar year six months later."""
    return F.year(F.add_months(F.to_date(col_of(ts)), 6))


def nulls_smallest(c) -> list[Column]:
    """Ordering components under which NULL sorts below every value."""
    c = col_of(c)
    return [c.isNotNull(), c]


def full_name(first, middle, last) -> Column:
    """First, optional middle and last name joined by single blanks; NULL first or last gives NULL."""
    return F.concat(col_of(first), F.lit(" "),
                    F.coalesce(F.concat(col_of(middle), F.lit(" ")), F.lit("")),
                    col_of(last))


def cut(c, n: int) -> Column:
    """Text cut to its first ``n`` characters, as a ``varchar(n)`` cast does."""
    return F.substring(col_of(c), 1, n)


def date_prefix(c) -> Column:
    """A date written as its first ten characters (drops a trailing zone mark such as 'Z')."""
    return F.try_to_date(F.substring(col_of(c), 1, 10), "yyyy-MM-dd")


def key_text(cols: list, types: dict[str, str]) -> Column:
    """Key values joined with '|': integers in decimal, dates as yyyy-MM-dd, text unchanged."""
    parts = []
    for c in cols:
        t = types.get(c, "string")
        if t == "date":
            parts.append(F.date_format(F.col(c), "yyyy-MM-dd"))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws("|", *parts)
