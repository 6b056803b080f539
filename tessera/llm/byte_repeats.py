"""Removes long byte strings that occur more than once, found with enhanced suffix arrays.

Any string of the given length contains an anchor: a shorter string chosen by its content. A sketch
of the whole corpus tells which anchors may repeat; their occurrences are brought together by
anchor, each with the bytes around it. For each anchor a suffix array over what follows it, with the
common-prefix lengths of neighbours, is scanned with a stack. Each interval of that array is a group
of occurrences that continue alike; where their bytes to the left differ, it is a maximal repeat,
and the left context that an occurrence shares with another one says how far the repeat reaches.
An anchor with very many occurrences is dealt to several tasks, which pass it on as narrower groups
that share more of the bytes next to it, until each group is small enough to be compared by one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import if_small
from tessera.llm.sketch import BROADCAST_BLOCKS, anchors, estimate_repeats, span_hashes
from tessera.llm.word_repeats import NO_ID
from tessera.session import stage

REPEAT_BYTES = 400
#: Bytes of a text whose anchors are looked for at once.
STEP = 1 << 20
#: Occurrences that a task holds to settle equal ones among themselves.
HELD = 20_000
#: Occurrences of an anchor that one task compares; groups with more are divided.
GROUP_ROWS = 20_000

#: An occurrence of an anchor, or a repeated span from k2 to ``at`` where ``before`` is NULL.
PLACES = ("k1 long, k2 long, id long, version long, at long, before binary, after binary, "
          "left_shared int, right_shared int")
COLUMNS = [c.split()[0] for c in PLACES.split(", ")]
GROUP = ["k1", "k2", "left_shared", "right_shared"]


def text_anchors(data: bytes, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per part of a text: its offset, places and hashes of its anchors, which are half as long as
    ``length``."""
    short = length // 2
    for offset in range(0, max(1, len(data) - length + 1), STEP):
        part = np.frombuffer(data, np.uint8)[offset:offset + STEP + length - 1]
        if len(part) >= length:
            starts = np.arange(len(part) - short + 1)
            hashes = span_hashes(part.astype(np.uint64), starts, starts + short)
            chosen = np.flatnonzero(anchors(hashes, length - short + 1)[1])
            yield offset, chosen, hashes[chosen]


def padded(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    flat = b"".join([s.ljust(width, b"\xff") for s in strings])
    return np.frombuffer(flat, np.uint8).reshape(-1, width), np.array([len(s) for s in strings])


def shared(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row and the next."""
    differs = rows[1:] != rows[:-1]
    first = np.where(differs.any(1), differs.argmax(1), rows.shape[1])
    return np.minimum(first, np.minimum(sizes[1:], sizes[:-1]))


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two strings."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax())


def prefix_intervals(lcp: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(common prefix, first, last) of every interval of a suffix array, inner ones first."""
    stack = [(0, 0)]
    for i, depth in enumerate([*lcp.tolist(), -1], start=1):
        first = i - 1
        while stack and stack[-1][0] > depth:
            height, first = stack.pop()
            if i - 1 > first:
                yield height, first, i - 1
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def reaches(before: list[bytes], after: list[bytes], need: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """How far each occurrence repeats to the left and right of its anchor, together at least ``need``.

    ``before`` holds the bytes to the left, read backwards. -1 where nothing long enough repeats.
    """
    n = len(after)
    left, right = np.full(n, -1), np.full(n, -1)
    if n == 2:
        reach = common(*before), common(*after)
        if sum(reach) >= need:
            left[:], right[:] = reach
        return left, right
    order = np.array(sorted(range(n), key=after.__getitem__))
    rows, sizes = padded(after, width)
    lcp = shared(rows[order], sizes[order])
    backward, lengths = padded(before, width)
    rank = np.empty(n, dtype=np.int64)
    rank[sorted(range(n), key=before.__getitem__)] = np.arange(n)
    for depth, first, last in prefix_intervals(lcp):
        group = order[first:last + 1]
        group = group[np.argsort(rank[group])]
        alike = shared(backward[group], lengths[group])  # the left contexts differ after these
        best = np.maximum(np.append(alike, -1), np.append(-1, alike))
        hit = best + depth >= need
        left[group[hit]] = np.maximum(left[group[hit]], best[hit])
        right[group[hit]] = np.maximum(right[group[hit]], depth)
    return left, right


def narrower(key: tuple, before: bytes, after: bytes, left: int, right: int, need: int) -> Iterator[tuple]:
    """The two narrower groups of an occurrence, as (k1, k2, left, right).

    A group's occurrences share ``left`` bytes before and ``right`` bytes after the anchor. Two that
    share ``need`` bytes in all also share half of what is missing on one side or the rest on the other.
    """
    missing = need - left - right
    half = (missing + 1) // 2
    for more_left, more_right in ((left + half, right), (left, right + missing - half + 1)):
        if len(before) >= more_left and len(after) >= more_right:
            name = repr((key, more_left, more_right)).encode()
            digest = xxhash.xxh3_128_digest(name + before[:more_left] + after[:more_right])
            yield *np.frombuffer(digest, np.int64).tolist(), more_left, more_right


def dealt(places: DataFrame, limit: int) -> DataFrame:
    """``places``, a stored table, with a ``cell``: 0, or from 1 on in groups of more than ``limit`` rows.

    Equal surroundings of an anchor come to the same cell. A group that is one place given many times
    isn't divided.
    """
    place = F.xxhash64("id", "version", "at")
    large = stage(places.groupBy(*GROUP).agg(F.count("*").alias("n"), F.min(place).alias("least"), F.max(place).alias("most"))
                  .where((F.col("n") > limit) & (F.col("least") != F.col("most")))
                  .select(*GROUP, F.ceil(F.col("n") / limit).alias("cells")))
    cell = F.coalesce(F.pmod(F.xxhash64("before", "after"), "cells") + 1, F.lit(0))
    return places.join(if_small(large), GROUP, "left").select(*COLUMNS, cell.alias("cell"))


def compare_groups(batches: Iterator[pd.DataFrame], length: int, limit: int) -> Iterator[pd.DataFrame]:
    """Repeated spans, from occurrences that come sorted by group and cell.

    A group in cell 0 is compared as a whole. One that was dealt to other cells is passed on as narrower
    groups; once it shares all the bytes of a repeat, its occurrences need no comparison.
    """
    short, need = length // 2, length - length // 2
    group, held = None, {}

    def span(place: tuple, left: int, right: int) -> tuple:
        doc, version, at = place
        return 0, at - left, doc, version, at + short + right, None, None, 0, 0

    def empty_held() -> list[tuple]:
        *key, left, right, cell = group
        around, places = list(held), list(held.values())
        if not cell:
            if len(held) < 2:
                return []
            reach = zip(*reaches([b for b, _ in around], [a for _, a in around], need, need))
            return [span(place, int(l), int(r)) for place, (l, r) in zip(places, reach) if l >= 0]
        if left + right == need:
            return [span(place, left, right) for place in places]
        return [(k1, k2, *place, before, after, l, r) for (before, after), place in held.items()
                for k1, k2, l, r in narrower(tuple(key), before, after, left, right, need)]

    for rows in batches:
        out = []
        for k1, k2, doc, version, at, before, after, left, right, cell in rows.itertuples(index=False, name=None):
            if (k1, k2, left, right, cell) != group:
                if held:
                    out += empty_held()
                group, held = (k1, k2, left, right, cell), {}
            place = doc, version, at
            if (before, after) in held:  # equal as far as one looks, unless it is the same place given twice
                if held[before, after] != place:
                    out += [span(p, len(before), len(after)) for p in (held[before, after], place)]
                continue
            if cell and len(held) == limit:
                out += empty_held()
                held = {}
            held[before, after] = place
        yield pd.DataFrame(out, columns=COLUMNS)
    if held:
        yield pd.DataFrame(empty_held(), columns=COLUMNS)


def settle_own(found: dict, length: int) -> pd.DataFrame:
    """One occurrence per anchor and surroundings; for those seen twice, all their spans as rows
    without surroundings."""
    out = []
    for (k1, k2, before, after), places in found.items():
        out.append((k1, k2, *places[0], before, after, 0, 0))
        if len(set(places)) > 1 and len(before) + len(after) >= length - length // 2:
            out += [(0, at - len(before), i, v, at + length // 2 + len(after), None, None, 0, 0)
                    for i, v, at in places]
    return pd.DataFrame(out, columns=COLUMNS)


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES, id_column: str = "doc_id",
                   broadcast_blocks: int = BROADCAST_BLOCKS) -> DataFrame:
    """Per row of ``docs``: the id, n_bytes, n_removed, n_spans and the kept bytes of its text.

    Every byte inside a string of ``length`` bytes (an even number) that also starts anywhere else,
    in the same or another text, is removed; strings are judged on the input and end with their text.
    n_spans counts the removed runs. Rows with equal id and text are one document given twice and get
    equal results; rows with NULL ids and different texts are different documents. NULL and short
    texts lose nothing. An empty table gives an empty result. A sketch of more than ``broadcast_blocks``
    blocks isn't broadcast.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    side = length - length // 2
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
                        F.xxhash64("text").alias("version"), "text")
    none = np.zeros(0, np.uint64)
    # of every ``side + 2`` bytes two begin an anchor
    marked, may_repeat = estimate_repeats(texts, lambda t: np.concatenate(
        [none, *[h for _, _, h in text_anchors(t.encode(), length)]]), side / 2 + 1, broadcast_blocks)

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = {}, 0
        for rows in batches:
            for doc, version, text, repeated in zip(rows["id"], rows["version"], rows["text"], rows["repeated"]):
                data = (text or "").encode()
                places = {offset + int(a) for offset, at, h in text_anchors(data, length) for a in at[may_repeat(h, repeated)]}
                for at in places:
                    end = at + length // 2
                    key = np.frombuffer(xxhash.xxh3_128_digest(data[at:end]), np.int64).tolist()
                    around = data[max(0, at - side):at][::-1], data[end:end + side]
                    found.setdefault((*key, *around), []).append((doc, version, at))
                size += len(places)
                if size > HELD:
                    yield settle_own(found, length)
                    found, size = {}, 0
        if found:
            yield settle_own(found, length)

    limit, found, places = GROUP_ROWS, [], stage(marked.mapInPandas(occurrences, PLACES))
    while True:  # each pass halves what a divided group's members may differ in
        found.append(places.where("before IS NULL").select("id", "version", F.col("k2").alias("first"), F.col("at").alias("last")))
        unsettled = places.where("before IS NOT NULL")
        if unsettled.isEmpty():
            break
        places = stage(dealt(unsettled, limit).repartition(tasks, "k1", "k2", "cell").sortWithinPartitions("k1", "k2", "cell")
                       .mapInPandas(lambda batches: compare_groups(batches, length, limit), PLACES))
    spans = reduce(DataFrame.unionByName, found)
    per_text = spans.groupBy("id", "version").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc, text, firsts, lasts in zip(rows["id"], rows["text"], rows["firsts"], rows["lasts"]):
                data = np.frombuffer((text or "").encode(), np.uint8)
                gone = np.zeros(len(data) + 1, dtype=np.int64)
                if firsts is not None:
                    np.add.at(gone, firsts, 1)
                    np.add.at(gone, lasts, -1)
                keep = np.cumsum(gone)[:-1] == 0
                spans_ = int((np.diff(np.append(True, keep).astype(np.int8)) == -1).sum())
                out.append((None if doc == NO_ID else doc, len(data), int((~keep).sum()), spans_, data[keep].tobytes()))
            yield pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"id": "Int64"})

    return texts.join(per_text, ["id", "version"], "left").mapInPandas(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)


def run_suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts of every document and a digest of what stays without repeated strings."""
    cut = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
