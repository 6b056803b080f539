"""A count-min sketch over the content-selected windows of a corpus.

Long windows are too many to count one by one. Each is represented by its anchor: of the shorter
windows inside it, the one with the smallest hash. Equal long windows have equal anchors at equal
places, so the anchor's count is never below the window's, and neighbouring windows mostly share
one. Tasks sketch the anchors of their texts; the sketches are merged block by block. Only the
question whether a window may occur twice is kept. The sketch can answer yes for a window that
occurs once, never no for one that repeats.

The sketch has a fixed number of cells per anchor, so its answers are as good for a large corpus as
for a small one. Up to a checked size it is broadcast, one bit per cell. Beyond that its blocks stay
where they were merged, and the anchors come to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stage

#: Cells of a row of the sketch for each anchor of the corpus.
CELLS_PER_ANCHOR = 8
#: Blocks of 256 KB that are broadcast at most.
BROADCAST_BLOCKS = 256
#: The first factor chooses the block of a hash, the others its cell in each row of the block.
FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xA24BAED4963EE407))
#: Anchors that a task holds before it passes them on.
HELD = 2_000_000

BASE = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for many spans, by prefix sums."""
    n = len(values)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((values + np.uint64(1)) * powers(BASE, n), dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, n + 1)[starts])


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows of ``width`` consecutive short ones: each window's smallest hash, and a mask of
    the short windows that are smallest in some window."""
    if len(hashes) < width:
        return hashes[:0], np.zeros(len(hashes), dtype=bool)
    least = sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, dtype=np.uint64)
    return least, sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes


class Blocks(NamedTuple):
    """Equal parts of a sketch, each with two rows of ``2 ** bits`` cells."""

    count: int
    bits: int

    @classmethod
    def sized(cls, anchors: float) -> Blocks:
        """Small blocks for a small corpus; larger ones once there would be very many."""
        cells = max(1.0, CELLS_PER_ANCHOR * anchors)
        bits = min(26, max(20, int(np.log2(cells)) - 13))
        return cls(int(np.ceil(cells / 2 ** bits)), bits)

    def block(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes * FACTORS[0]) >> np.uint64(32)) * np.uint64(self.count) >> np.uint64(32)

    def cells(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Per row, the cell of each hash within its block."""
        first, second = ((hashes * f) >> np.uint64(64 - self.bits) for f in FACTORS[1:])
        return [first, second + np.uint64(1 << self.bits)]


def partial_sketch(keys: np.ndarray, hashes: np.ndarray, blocks: Blocks, with_anchors: bool) -> pd.DataFrame:
    """A task's sketch, a row per block, and with ``with_anchors`` the anchors themselves."""
    number = blocks.block(hashes)
    width = np.uint64(blocks.bits + 1)
    at = np.sort(np.concatenate([number << width | c for c in blocks.cells(hashes)]))
    at = at[np.concatenate([[True, True], at[2:] != at[:-2]])[:len(at)]]  # two of a cell are enough
    found, first = np.unique(at >> width, return_index=True)
    inside = (at & np.uint64((1 << int(width)) - 1)).astype(np.uint32)
    out = [(int(b), part.tobytes(), None, None) for b, part in zip(found, np.split(inside, first[1:]))]
    if with_anchors:
        order = np.argsort(number, kind="stable")
        found, first = np.unique(number[order], return_index=True)
        out += [(int(b), None, k.tobytes(), h.tobytes())
                for b, k, h in zip(found, np.split(keys[order], first[1:]), np.split(hashes[order], first[1:]))]
    return pd.DataFrame(out, columns=["block", "cells", "keys", "hashes"])


def merged_blocks(batches: Iterator[pd.DataFrame], blocks: Blocks) -> Iterator[tuple[int, np.ndarray, list]]:
    """(block, its counts up to two, anchors) from rows sorted by block, partial sketches first.

    The anchors of a block come in several lots; a block without any comes once.
    """
    now, total, told = None, np.zeros(0, np.uint8), True
    for rows in batches:
        for block, cells, keys, hashes in rows.itertuples(index=False, name=None):
            if block != now:
                if not told:
                    yield now, total, []
                now, total, told = block, np.zeros(2 << blocks.bits, dtype=np.uint8), False
            if cells is None:
                told = True
                yield now, total, [np.frombuffer(keys, np.int64), np.frombuffer(hashes, np.uint64)]
                continue
            at = np.frombuffer(cells, dtype=np.uint32)
            again = np.concatenate([[False], at[1:] == at[:-1]])
            for part in (at[~again], at[again]):
                total[part] = np.minimum(total[part] + 1, 2)
    if not told:
        yield now, total, []


def estimate_repeats(texts: DataFrame, anchors_of: Callable[[str], np.ndarray], bytes_per_anchor: float,
                     broadcast_blocks: int = BROADCAST_BLOCKS
                     ) -> tuple[DataFrame, Callable[[np.ndarray, np.ndarray | None], np.ndarray]]:
    """``texts`` with a column ``repeated``, and a function that tells which anchors may repeat.

    ``texts`` has the columns id, version and text; ``anchors_of`` gives the anchor hashes of a text.
    The function takes some anchor hashes of a text and that row's ``repeated``. ``bytes_per_anchor``,
    the text that an anchor stands for on average, only sets the size of the sketch.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = Blocks.sized(size / bytes_per_anchor)
    spread = blocks.count << blocks.bits > broadcast_blocks << 20

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, held, n = [], [], 0
        for rows in batches:
            for key, text in zip(rows["key"], rows["text"]):
                held.append(anchors_of(text or ""))
                keys.append(np.full(len(held[-1]), key, dtype=np.int64))
                n += len(held[-1])
                if n > HELD:
                    yield partial_sketch(np.concatenate(keys), np.concatenate(held), blocks, spread)
                    keys, held, n = [], [], 0
        if n:
            yield partial_sketch(np.concatenate(keys), np.concatenate(held), blocks, spread)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = texts.withColumn("key", F.xxhash64("id", "version"))  # two texts with one key only share their estimates
    parts = (keyed.select("key", "text").mapInPandas(count, "block long, cells binary, keys binary, hashes binary")
             .repartition(tasks, "block").sortWithinPartitions("block", F.col("cells").isNull()))

    if not spread:
        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for block, total, _ in merged_blocks(batches, blocks):
                yield pd.DataFrame({"block": [block], "bits": [np.packbits(total > 1).tobytes()]})

        bits = np.zeros((blocks.count, 2 << (blocks.bits - 3)), dtype=np.uint8)
        for r in parts.mapInPandas(pack, "block long, bits binary").toLocalIterator():  # of checked size
            bits[r["block"]] = np.frombuffer(r["bits"], dtype=np.uint8)
        shared = spark.sparkContext.broadcast(bits.reshape(-1))
        return (texts.withColumn("repeated", F.lit(None).cast("array<long>")),
                lambda hashes, _: may_repeat(shared.value, blocks, hashes))

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, total, anchors_ in merged_blocks(batches, blocks):
            if anchors_:
                keys, hashes = anchors_
                first, second = blocks.cells(hashes)
                hit = (total[first] > 1) & (total[second] > 1)
                yield pd.DataFrame({"key": keys[hit], "hash": hashes[hit].view(np.int64)})

    repeated = stage(parts.mapInPandas(answer, "key long, hash long").groupBy("key")
                     .agg(F.collect_set("hash").alias("repeated")))
    return (keyed.join(repeated, "key", "left").drop("key"),
            lambda hashes, marked: np.isin(hashes, [] if marked is None else marked.view(np.uint64)))


def may_repeat(bits: np.ndarray, blocks: Blocks, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is estimated to occur twice or more."""
    out = np.ones(len(hashes), dtype=bool)
    base = blocks.block(hashes) << np.uint64(blocks.bits + 1)
    for cells in blocks.cells(hashes):
        at = base | cells
        out &= (bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return out
