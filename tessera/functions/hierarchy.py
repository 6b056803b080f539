"""Decoding compact binary tree ids (hex) into readable paths such as '/3/1/'.

The id's bits, with trailing zero bits dropped, are a sequence of tokens read from the
left. A token's prefix fixes its length and which of its bits hold the value; its last
bit says whether the next step is a child ('/') or a sibling fraction ('.'). An
unknown prefix, or too few bits left, stops decoding and keeps the path so far.

Everything is one projection of built-in expressions: hex to bits per character, an
anchored ``regexp_extract_all`` to cut the tokens, and ``transform`` to render them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token classes: (prefix, total bits, 1-based value bit positions, value offset).
TOKEN_CLASSES = [
    ("01", 5, [3, 4], 0),
    ("100", 6, [4, 5], 4),
    ("101", 7, [4, 5, 6], 8),
    ("110", 12, [4, 5, 7, 9, 10, 11], 16),
    ("1110", 18, [5, 6, 7, 9, 10, 11, 13, 15, 16, 17], 80),
]


def hex_to_bits(hex_col: Column) -> Column:
    """Bit string of a hex string, four bits per hex digit."""
    digits = F.split(F.upper(hex_col), "")
    return F.array_join(F.transform(digits, lambda d: F.lpad(F.conv(d, 16, 2), 4, "0")), "")


def _token_regex() -> str:
    alts = [f"{p}[01]{{{n - len(p)}}}" for p, n, _, _ in TOKEN_CLASSES]
    return r"\G(" + "|".join(alts) + ")"


def _token_value(t: Column) -> Column:
    expr = None
    for prefix, _, positions, offset in TOKEN_CLASSES:
        bits = F.concat(*[F.substring(t, p, 1) for p in positions])
        value = F.conv(bits, 2, 10).cast("long") + F.lit(offset)
        cond = t.startswith(prefix)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def decode_path(hex_col: Column) -> Column:
    """Readable path of a hex tree id; NULL or empty gives the root '/'."""
    bits = F.regexp_replace(hex_to_bits(F.coalesce(hex_col, F.lit(""))), "0+$", "")
    tokens = F.regexp_extract_all(bits, F.lit(_token_regex()), 1)
    steps = F.transform(tokens, lambda t: F.concat(
        _token_value(t).cast("string"),
        F.when(F.substring(t, -1, 1) == "1", F.lit("/")).otherwise(F.lit("."))))
    return F.concat(F.lit("/"), F.array_join(steps, ""))


def path_level(path: Column) -> Column:
    """Depth of a path: the number of '/' minus one."""
    return (F.length(path) - F.length(F.regexp_replace(path, "/", "")) - 1).cast("int")
