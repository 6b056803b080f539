"""Exact duplicate removal with an extendible-hash index kept in shared files.

Texts count as equal when they are the same after every run of white space is replaced by one
blank. The key space of a 64-bit text hash is divided by a directory that starts with one
bucket and doubles: a bucket with more texts than it may hold is split in two, the others
stay. Every bucket is a range of keys with one owner task. The owner reads the texts of its
range in key order, chains those that share a key and tells them apart by their bytes. The
resulting index, one row per distinct text, is a table in the shared folder.

Copies are merged before the shuffle by the tasks that read them, so that a text which a third
of all rows repeat reaches its owner only a few times per reading task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import SPACE_RUN, spare_name
from tessera.session import stage

#: Texts held by a reading task, in characters, before it passes its merged copies on.
HELD_CHARS = 32_000_000
#: Owner ranges per shuffle partition: enough to even out their sizes.
BUCKETS_PER_PARTITION = 16

ENTRY = "key long, text string, keep_id long, group_size long, bucket int"
INDEX = "key long, chain int, keep_id long, group_size long, text_sha256 string"


def grow_directory(counts: dict[int, int], bits: int, capacity: int) -> list[int]:
    """Lower key bounds of the buckets, as prefixes of ``bits`` bits in ascending order.

    ``counts`` gives the number of texts per key prefix. A bucket above ``capacity`` splits at
    its middle until it fits or has a single prefix.
    """
    total = np.zeros((1 << bits) + 1, dtype=np.int64)
    for prefix, n in counts.items():
        total[prefix + 1] += n
    total = total.cumsum()
    bounds, pending = [], [(0, 1 << bits)]
    while pending:
        low, high = pending.pop()
        if total[high] - total[low] > capacity and high - low > 1:
            middle = (low + high) // 2
            pending += [(middle, high), (low, middle)]
        else:
            bounds.append(low)
    return bounds


def merge_copies(bounds: list[int], bits: int):
    """A task function that merges equal texts of its rows and names each text's bucket."""
    edges = np.array(bounds, dtype=np.int64)

    def flush(held: dict) -> pd.DataFrame:
        out = pd.DataFrame([(k, t, i, n) for (k, t), (i, n) in held.items()],
                           columns=["key", "text", "keep_id", "group_size"])
        out["keep_id"] = out["keep_id"].astype("Int64")
        prefix = (out["key"].to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
        return out.assign(bucket=np.searchsorted(edges, prefix, side="right") - 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, chars = {}, 0
        for rows in batches:
            ids = [None if pd.isna(i) else int(i) for i in rows["id"]]
            for key, text, i in zip(rows["key"].tolist(), rows["text"].tolist(), ids):
                first, n = held.get((key, text), (None, 0))
                if not n:
                    chars += len(text)
                held[key, text] = (i if first is None else first if i is None else min(first, i), n + 1)
            if chars > HELD_CHARS:
                yield flush(held)
                held, chars = {}, 0
        if held:
            yield flush(held)

    return run


def own_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index rows for a task's key ranges; entries come sorted by key.

    Only the chain of the current key is in memory.
    """
    def closed(key: int, chain: dict) -> list[tuple]:
        return [(key, at, i, n, hashlib.sha256(text).hexdigest())
                for at, (text, (i, n)) in enumerate(chain.items())]

    last, chain = None, {}
    for rows in batches:
        done = []
        ids = [None if pd.isna(i) else int(i) for i in rows["keep_id"]]
        for key, text, i, n in zip(rows["key"].tolist(), rows["text"].tolist(), ids, rows["group_size"].tolist()):
            if key != last:
                if chain:
                    done += closed(last, chain)
                last, chain = key, {}
            data = text.encode()
            first, before = chain.get(data, (None, 0))
            chain[data] = (i if first is None else first if i is None else min(first, i), before + n)
        yield index_rows(done)
    if chain:
        yield index_rows(closed(last, chain))


def index_rows(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["key", "chain", "keep_id", "group_size", "text_sha256"])
    return out.astype({"keep_id": "Int64"})


def build_index(texts: DataFrame) -> DataFrame:
    """The stored index of ``texts`` (id, key, text): one row per distinct text.

    keep_id is the smallest id that has the text (NULL if all are NULL), group_size the number
    of rows, chain the text's place among those that share its key.
    """
    spark = texts.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * BUCKETS_PER_PARTITION
    bits = min(24, buckets.bit_length() + 3)
    prefixes = texts.select("key").distinct().groupBy(
        F.shiftrightunsigned("key", 64 - bits).alias("prefix")).count()
    counts = dict(map(tuple, prefixes.collect()))  # at most 2^bits numbers
    bounds = grow_directory(counts, bits, max(1, sum(counts.values()) // buckets))
    entries = texts.mapInPandas(merge_copies(bounds, bits), ENTRY)
    owned = entries.repartition(partitions, "bucket").sortWithinPartitions("bucket", "key")
    return stage(owned.mapInPandas(own_ranges, INDEX))


def group_copies(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    keep_id is the smallest id among the rows with an equal text. ``kept`` is true for that row;
    if ids repeat, for every row that has the smallest one. NULL texts equal the empty text. A
    NULL id is never kept while another row of its group has an id; a group without any id
    keeps all its rows. An empty table gives an empty result.
    """
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), SPACE_RUN, " ")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text")
                        ).withColumn("key", F.xxhash64("text"))
    index = build_index(texts).drop("chain")
    rows = texts.select("id", "key", F.sha2("text", 256).alias("text_sha256"))
    return rows.join(index, ["key", "text_sha256"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without repeated texts: of equal texts, the row with the smallest id stays.

    Rows that agree in the text and in that id are copies too, and one of them stays. Columns
    are kept as they are.
    """
    groups = group_copies(docs, id_column)
    mark, stay_id, stay_text = (spare_name(docs, name) for name in ("text_sha256", "stay_id", "stay_text"))
    stays = groups.where("kept").select(F.col(id_column).alias(stay_id), F.col("text_sha256").alias(stay_text)).distinct()
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), SPACE_RUN, " ")
    marked = docs.withColumn(mark, F.sha2(text, 256))
    return (marked.join(stays, F.col(id_column).eqNullSafe(F.col(stay_id)) & (F.col(mark) == F.col(stay_text)),
                        "left_semi").dropDuplicates([id_column, mark]).drop(mark))


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of equal texts it belongs to and whether it stays."""
    return group_copies(table(spark, data_dir, "documents").select("doc_id", "text"))
