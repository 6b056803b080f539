"""Finds stretches of words that repeat with a period, by way of a grammar of the texts.

Re-Pair replaces the frequent pairs of neighbouring words by new symbols, then pairs of symbols, until
no pair is left that occurs twice. A repeated passage becomes one symbol with many positions. Every run
lies across the middle of some symbol: the smallest one that holds it whole. So the runs across a
symbol's middle are computed once, moved to each position of the symbol, and those that are only part
of a longer run with the same period are dropped. What Re-Pair leaves of a text is joined pair by pair
into one last tree, so that every gap between words is the middle of some symbol.

A task works on many texts at once, whole ones, with numpy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of the texts that are worked on together; a longer text is worked on alone.
BATCH_WORDS = 1 << 18
#: Pairs of positions that are compared at once.
COMPARED = 1 << 20
#: The shortest run that counts, in words.
LEAST_WORDS = 12
FOUND = "n_words long, runs array<struct<start:long,length:long,period:long>>, kept string"

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def repair(words: np.ndarray) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Re-Pair over word ids, which no two texts share.

    Returns the symbols as (start, middle, end) of one place where each stands, then for every place
    of a symbol the symbol and its start; last the starts of the symbols that remain.
    In each pass, every pair that is more frequent than the pairs overlapping it is replaced. A pair
    that occurs once can't be part of a later pair that occurs twice, so it isn't counted again.
    """
    symbols, starts = words.astype(np.int64), np.arange(len(words) + 1)
    open_gaps = np.ones(max(len(words) - 1, 0), dtype=bool)
    new, rules, uses = len(words), [], []
    while open_gaps.any():
        at = np.flatnonzero(open_gaps)
        codes, pair, times = np.unique((symbols[at] << 32) | symbols[at + 1], return_inverse=True, return_counts=True)
        # Equally frequent pairs are put in a scattered order, so that long passages give flat trees.
        scattered = (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
        rank = np.empty(len(codes), dtype=np.int64)
        rank[np.lexsort((scattered, times))] = np.arange(1, len(codes) + 1)
        rank[times < 2] = 0
        weight = np.zeros(len(symbols) + 1, dtype=np.int64)  # of the gap before each symbol; 0 at both ends
        weight[at + 1] = rank[pair]
        # A stretch of one repeated symbol has equal neighbouring pairs: every second one is taken.
        first = np.flatnonzero(np.diff(weight, prepend=-1))
        length = np.diff(first, append=len(weight))
        before, after = np.append(-1, weight[first[:-1]]), np.append(weight[first[1:]], -1)
        best = (weight[first] > before) & (weight[first] > after) & (weight[first] > 0)
        gap = np.repeat(first[best], length[best])
        step = np.arange(len(gap)) - np.repeat(np.cumsum(length[best]) - length[best], length[best])
        left = (gap + step)[step % 2 == 0] - 1
        open_gaps[at[rank[pair] == 0]] = False
        if not len(left):
            continue
        _, one, symbol = np.unique(weight[left + 1], return_index=True, return_inverse=True)
        rules.append(np.stack([starts[left], starts[left + 1], starts[left + 2]])[:, one])
        uses.append(np.stack([symbol + (new - len(words)), starts[left]]))
        symbols[left] = symbol + new
        new += len(one)
        stays = np.ones(len(symbols), dtype=bool)
        stays[left + 1] = False
        symbols, starts, open_gaps = symbols[stays], starts[np.append(stays, True)], open_gaps[stays[1:]]
    none = np.empty((3, 0), dtype=np.int64)
    return tuple(np.hstack([none, *rules])), np.hstack([none[:2], *uses]), starts[:-1]


def joined(starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> Spans:
    """Binary trees over the symbols that remain of each text: (start, middle, end) of every node."""
    nodes = [np.empty((3, 0), dtype=np.int64)]
    while len(starts):
        first = np.searchsorted(text, text)  # where each node's text begins
        left = np.flatnonzero(((np.arange(len(text)) - first) % 2 == 0) & (np.append(text[1:], -1) == text))
        if not len(left):
            break
        nodes.append(np.stack([starts[left], starts[left + 1], ends[left + 1]]))
        ends = ends.copy()
        ends[left] = ends[left + 1]
        stays = np.ones(len(text), dtype=bool)
        stays[left + 1] = False
        starts, ends, text = starts[stays], ends[stays], text[stays]
    return tuple(np.hstack(nodes))


class Alike:
    """Says how far two places of a word sequence agree, to the right or to the left.

    Level k names the stretches of 2**k words, equal ones alike. A stretch that occurs once has a
    negative name and no longer one is looked at there, so few places take part in the high levels.
    """

    def __init__(self, words: np.ndarray):
        self.levels, names, half = [], words.astype(np.int64), 0
        places = np.arange(len(words))
        while True:
            _, name, times = np.unique(names, return_inverse=True, return_counts=True)
            again = times[name] > 1
            places = places[again]
            if not len(places):
                break
            level = -1 - np.arange(len(words))
            level[places] = name[again]
            self.levels.append(level)
            half = 1 << (len(self.levels) - 1)
            places = places[places + half < len(words)]
            places = places[level[places + half] >= 0]
            names = (level[places] << 32) | level[places + half]

    def right(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and from ``b`` on, at most ``most``."""
        size = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            i, j, level = a + size, b + size, self.levels[k]
            fits = np.maximum(i, j) < len(level)
            same = fits & (level[np.where(fits, i, 0)] == level[np.where(fits, j, 0)])
            size += same.astype(np.int64) << k
        return np.minimum(size, most)

    def left(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words before ``a`` and before ``b``, at most ``most``."""
        size = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            i, j, level = a - size - (1 << k), b - size - (1 << k), self.levels[k]
            fits = np.minimum(i, j) >= 0
            same = fits & (level[np.where(fits, i, 0)] == level[np.where(fits, j, 0)])
            size += same.astype(np.int64) << k
        return np.minimum(size, most)


def across(words: np.ndarray, alike: Alike, start: np.ndarray, middle: np.ndarray, end: np.ndarray,
           least: int) -> np.ndarray:
    """Repetitions inside each span that touch its middle: (span, start, end, period) as rows.

    One with period p has p words on one side of the middle, so the words next to the middle are
    compared with those p words further on, and p words before.
    """
    found = [np.empty((4, 0), dtype=np.int64)]
    for reach, sign in ((end - middle, 0), (middle - start, 1)):
        upto = np.cumsum(reach)
        low = 0
        while low < len(reach):
            high = max(low + 1, int(np.searchsorted(upto, (upto[low - 1] if low else 0) + COMPARED, "right")))
            span = np.repeat(np.arange(low, high), reach[low:high])
            period = np.arange(len(span)) - np.repeat(upto[low:high] - reach[low:high] - (upto[low - 1] if low else 0),
                                                      reach[low:high]) + 1
            a = middle[span] - sign * period
            b = a + period
            hit = words[a - 1] == words[b - 1]
            hit |= words[a] == words[np.minimum(b, len(words) - 1)]
            span, period, a, b = span[hit], period[hit], a[hit], b[hit]
            right = alike.right(a, b, end[span] - b)
            left = alike.left(a, b, a - start[span])
            long = left + right >= np.maximum(period, least - period)
            found.append(np.stack([span, a - left, b + right, period])[:, long])
            low = high
    return np.hstack(found)


def first_of(rows: np.ndarray, keys: int) -> np.ndarray:
    """Of the columns of ``rows`` that agree in the first ``keys`` rows, the one least in the rest."""
    rows = rows[:, np.lexsort(rows[::-1])]
    if rows.shape[1]:
        rows = rows[:, np.append(True, (rows[:keys, 1:] != rows[:keys, :-1]).any(0))]
    return rows


def runs(words: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of ``words`` as columns (start, end, period), by start and then period.

    ``text`` numbers the text of each word; different texts must not share a word id.
    """
    (start, middle, end), uses, left_over = repair(words)
    tree = joined(left_over, np.append(left_over[1:], len(words)), text[left_over])
    rules = len(start)
    uses = np.hstack([uses, np.stack([np.arange(len(tree[0])) + rules, tree[0]])])
    start, middle, end = (np.append(a, b) for a, b in zip((start, middle, end), tree))
    wide = np.flatnonzero(end - start >= least)
    inside = across(words, Alike(words), start[wide], middle[wide], end[wide], least)
    inside[0] = wide[inside[0]]
    inside = first_of(inside, 3)

    uses = uses[:, np.argsort(uses[0], kind="stable")]
    low, high = (np.searchsorted(uses[0], inside[0], side) for side in ("left", "right"))
    which = np.repeat(np.arange(inside.shape[1]), high - low)
    use = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high, high - low)
    shift = uses[1][use] - start[inside[0][which]]
    placed = np.stack([inside[3][which], inside[1][which] + shift, -(inside[2][which] + shift)])

    # With one period, runs overlap by less than it: what ends no later than an earlier start is a part.
    placed = placed[:, np.lexsort(placed[::-1])]
    reached = placed[0] * (len(words) + 1) - placed[2]
    longer = np.append(True, reached[1:] > np.maximum.accumulate(reached)[:-1]) if len(reached) else np.empty(0, bool)
    period, begin, stop = placed[:, longer]
    return first_of(np.stack([begin, -stop, period]), 2)


def texts_runs(texts: list[list[bytes]], least: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Per text, given as its words: its runs (start, length, period) and the words without the repeats."""
    sizes = [len(t) for t in texts]
    ids, number = [], count()
    for words in texts:
        own = defaultdict(number.__next__)
        ids.extend(map(own.__getitem__, words))
    first = np.cumsum([0, *sizes])
    found = runs(np.array(ids, dtype=np.int64), np.repeat(np.arange(len(texts)), sizes), least)
    change = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(change, found[0] + found[2], 1)
    np.add.at(change, found[1], -1)
    repeated = np.cumsum(change) > 0
    upto = np.searchsorted(found[0], first)
    for k, words in enumerate(texts):
        begin, end, period = found[:, upto[k]:upto[k + 1]]
        own = np.stack([begin - first[k], end - begin, period], axis=1)
        if len(own):
            words = [w for w, again in zip(words, repeated[first[k]:first[k + 1]].tolist()) if not again]
        yield own, words


def find_runs(docs: DataFrame, text_column: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Adds to each row its periodic runs of words, and the text with each run cut to one period.

    Adds the columns ``n_words``, ``runs`` (start, length, period; by start, then period) and ``kept``,
    in place of columns with these names. Words are separated by ASCII white space. A run is a stretch
    of at least ``least`` words and two periods, with its smallest period, that can't be made longer.
    NULL and empty texts have no words and no runs. Repeated rows are handled one by one.
    """
    rest = [c for c in docs.columns if c.lower() not in ("n_words", "runs", "kept")]

    def solved(frame: pd.DataFrame, texts: list[list[bytes]]) -> pd.DataFrame:
        found = list(texts_runs(texts, least))
        return frame.assign(
            n_words=[len(t) for t in texts],
            runs=[[dict(zip(("start", "length", "period"), r)) for r in own.tolist()] for own, _ in found],
            kept=[b" ".join(words).decode("utf-8", "surrogatepass") for _, words in found])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            low, texts, size = 0, [], 0
            for at, text in enumerate(frame[text_column], 1):
                texts.append(text.encode("utf-8", "surrogatepass").split() if isinstance(text, str) else [])
                size += len(texts[-1])
                if size >= BATCH_WORDS or at == len(frame):
                    yield solved(frame.iloc[low:at], texts)
                    low, texts, size = at, [], 0

    source = docs.select(*rest)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema), FOUND])
    return source.mapInPandas(search, schema)


def run_digests(found: DataFrame, id_column: str) -> DataFrame:
    """Of the rows of ``find_runs``: how many runs, the longest one, and digests of all runs and the kept text.

    Of equally long runs the first counts, then the one with the smaller period; without runs its
    columns are NULL.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    return found.withColumn("longest", longest).select(
        id_column, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))
