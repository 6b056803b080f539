"""Removes passages that repeat within or across documents, judged by windows of words.

A count-min sketch over the whole corpus tells which windows may repeat. A second pass takes only
those and groups them exactly, by a 128-bit hash of their words: the earliest stays, every other
occurrence is removed. Tasks settle repeats among their own rows first and send a window on once,
so a passage that a third of all documents share stays small in the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.sketch import BROADCAST_BLOCKS, anchors, estimate_repeats, span_hashes

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
HELD_WINDOWS = 300_000
NO_ID = (1 << 63) - 1

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SPANS = "k1 long, k2 long, id long, version long, start int, n int"
ORDER = ["k1", "k2", "id", "version", "start"]


def word_anchors(joined: bytes, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest anchor hash of every window, and the hashes of the chosen anchors."""
    short = min(ANCHOR_WORDS, window)
    if len(ends) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    starts = np.concatenate([[0], ends[:-1] + 1])
    hashes = span_hashes(np.frombuffer(joined, np.uint8).astype(np.uint64), starts[:len(ends) - short + 1], ends[short - 1:])
    least, chosen = anchors(hashes, window - short + 1)
    return least, hashes[chosen]


def split_words(text: str | None) -> tuple[list[bytes], bytes, np.ndarray]:
    """The words of a text, the words joined by blanks, and where each ends in that."""
    words = WORD.findall((text or "").encode())
    return words, b" ".join(words), np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1


def runs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First number and length of each run of consecutive numbers in ascending ``at``."""
    first = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1])) if len(at) else np.zeros(0, np.int64)
    return at[first], np.diff(np.append(first, len(at)))


def settle_own(found: list[tuple]) -> pd.DataFrame:
    """Of a task's windows, one row (n = 0) for the earliest of each kind; the others are removed."""
    ids, versions, starts, keys = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((starts, versions, ids, keys["b"], keys["a"]))
    keys, ids, versions, starts = keys[order], ids[order], versions[order], starts[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    group = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    first = (ids == ids[group]) & (versions == versions[group]) & (starts == starts[group])
    kept = pd.DataFrame({"k1": keys["a"][new], "k2": keys["b"][new], "id": ids[new], "version": versions[new],
                         "start": starts[new], "n": 0})
    gone = pd.DataFrame({"id": ids[~first], "version": versions[~first], "start": starts[~first]}
                        ).sort_values(["id", "version", "start"])
    breaks = (gone.diff() != [0, 0, 1]).any(axis=1).to_numpy()
    spans = gone[breaks].assign(n=np.diff(np.append(np.flatnonzero(breaks), len(gone))))
    spread = (spans["id"] * 1_000_003 + spans["start"]).to_numpy(np.int64)  # any value that spreads the rows
    return pd.concat([kept, spans.assign(k1=spread, k2=0)])[["k1", "k2", "id", "version", "start", "n"]]


def later_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans to remove, from rows that are sorted by window and place."""
    last = None
    for rows in batches:
        done, rows = rows[rows["n"] > 0], rows[rows["n"] == 0]
        if len(rows):
            if last is not None:
                rows = pd.concat([last, rows])
            values = rows[ORDER].to_numpy(np.int64)
            new = np.concatenate([[True], (values[1:, :2] != values[:-1, :2]).any(1)])
            group = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            last = rows.iloc[group[-1]:group[-1] + 1]
            later = (values[:, 2:] != values[group, 2:]).any(1)
            done = pd.concat([done, rows[later].assign(n=1)])
        yield done[["id", "version", "start", "n"]]


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, id_column: str = "doc_id",
                   broadcast_blocks: int = BROADCAST_BLOCKS) -> DataFrame:
    """Per row of ``docs``: the id, n_words, n_removed and the kept words joined by blanks.

    Every word in a window of ``window`` words that also starts earlier, in a row with a smaller id
    or before in the same text, is removed; windows are judged on the input. Rows with equal id and
    text are one document given twice and get equal results; rows that share an id but not the text
    are ordered by a hash of it, and NULL ids come last. NULL and short texts lose nothing. An empty
    table gives an empty result. A sketch of more than ``broadcast_blocks`` blocks isn't broadcast.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
                        F.xxhash64("text").alias("version"), "text")
    short = min(ANCHOR_WORDS, window)
    # of every ``window - short + 2`` words two begin an anchor; a word takes some 6 bytes
    marked, may_repeat = estimate_repeats(texts, lambda t: word_anchors(*split_words(t)[1:], window)[1],
                                          3 * (window - short + 2), broadcast_blocks)
    pair = np.dtype([("a", "<i8"), ("b", "<i8")])

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for rows in batches:
            for doc, version, text, repeated in zip(rows["id"], rows["version"], rows["text"], rows["repeated"]):
                _, joined, ends = split_words(text)
                at = np.flatnonzero(may_repeat(word_anchors(joined, ends, window)[0], repeated))
                if len(at):
                    begins = np.where(at > 0, ends[at - 1] + 1, 0).tolist()
                    keys = b"".join([xxhash.xxh3_128_digest(joined[a:b]) for a, b in zip(begins, ends[at + window - 1].tolist())])
                    found.append((np.full(len(at), doc), np.full(len(at), version), at, np.frombuffer(keys, dtype=pair)))
                    size += len(at)
                if size > HELD_WINDOWS:
                    yield settle_own(found)
                    found, size = [], 0
        if found:
            yield settle_own(found)

    spans = (marked.mapInPandas(candidates, SPANS).repartition(tasks, "k1", "k2").sortWithinPartitions(*ORDER)
             .mapInPandas(later_windows, "id long, version long, start int, n int"))
    per_text = spans.groupBy("id", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc, text, starts, counts in zip(rows["id"], rows["text"], rows["starts"], rows["counts"]):
                words = WORD.findall((text or "").encode())
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                if starts is not None:
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, np.asarray(starts) + np.asarray(counts) + window - 1, -1)
                keep = np.cumsum(gone)[:-1] == 0
                kept = b" ".join([w for w, k in zip(words, keep.tolist()) if k])
                out.append((None if doc == NO_ID else doc, len(words), int((~keep).sum()), kept.decode()))
            yield pd.DataFrame(out, columns=["id", "n_words", "n_removed", "kept"]).astype({"id": "Int64"})

    return texts.join(per_text, ["id", "version"], "left").mapInPandas(
        cut, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_column)


def run_word_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and a digest of what stays without repeated passages."""
    cut = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
