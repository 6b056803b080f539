"""Helpers that several corpus operators share."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

#: A table of at most this many short rows may be broadcast; larger ones are joined by shuffle.
SMALL_ROWS = 100_000


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def if_small(table: DataFrame, limit: int = SMALL_ROWS) -> DataFrame:
    """``table`` marked for broadcast when it has at most ``limit`` rows, else as it is.

    Pass a stored table, since its rows are counted.
    """
    return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table


def spare_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def kept_by_worker(key: str, make: Callable[[], Any]) -> Any:
    """``make()``, called once in each Python worker process and kept for its later tasks.

    Functions are sent to the workers by value and have no module of their own there.
    """
    store = sys.modules.setdefault("tessera_worker_store", types.ModuleType("tessera_worker_store")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]
