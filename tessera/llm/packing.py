"""Best-fit-decreasing packing of tokenized documents into sequences of fixed length.

Lengths are whole numbers up to the sequence length, so the whole corpus can be packed at once
from the count of pieces per length: the plan treats equal pieces and equally full sequences as
runs, and finds the tightest open sequence with a segment tree over remaining capacities. Its
size depends on the sequence length alone, not on the corpus. Tasks then look up where the n-th
piece of each length belongs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import if_small
from tessera.llm.vocabulary import byte_level_encoder, read_vocabulary, tokenizer_file
from tessera.session import stage

SEQUENCE_TOKENS = 1024
END_TOKEN = 2

PIECES = "doc_id long, piece int, start long, length int, ids binary, task int, rank long"


class OpenSequences:
    """Runs of open sequences by remaining capacity, with a segment tree over capacities."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.size)
        self.runs = defaultdict(list)

    def _mark(self, capacity: int) -> None:
        at = capacity + self.size
        self.used[at] = bool(self.runs[capacity])
        while at > 1:
            at //= 2
            self.used[at] = self.used[2 * at] or self.used[2 * at + 1]

    def put(self, capacity: int, first: int, count: int) -> None:
        """Add ``count`` sequences from number ``first`` on that have ``capacity`` left."""
        if capacity and count:
            self.runs[capacity].append((first, count))
            self._mark(capacity)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return a run (capacity, first, count) with the least capacity >= length."""
        at = length + self.size
        if not self.used[at]:
            while at > 1 and not (at % 2 == 0 and self.used[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.used[2 * at] else 2 * at + 1
        capacity = at - self.size
        first, count = self.runs[capacity].pop()
        self._mark(capacity)
        return capacity, first, count


def plan_packing(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Where pieces go, given their number per length.

    For each length an array of rows (from rank, first sequence, offset): the pieces with ranks
    from that one to the next row's go to consecutive sequences, at that offset.
    """
    plan, free, made = defaultdict(list), OpenSequences(capacity), 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = free.take_tightest(length)
            if found is None:
                room, first = capacity, made
                count = -(-left // (capacity // length))
                made += count
            else:
                room, first, count = found
            each = room // length
            full = min(count, left // each)
            rest = min(left, each) if not full else 0
            for filled, times in ((full, each), (1, rest)):
                if filled and times:
                    for k in range(times):
                        plan[length].append((rank, first, capacity - room + k * length))
                        rank += filled
                        left -= filled
                    free.put(room - times * length, first, filled)
                    first, count = first + filled, count - filled
                    break
            free.put(room, first, count)
    return {length: np.array(rows, dtype=np.int64) for length, rows in plan.items()}


def cut(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """(start, ids) of the pieces of a document; only the first may be shorter than ``capacity``."""
    start, end = 0, len(ids) % capacity or min(capacity, len(ids))
    while start < len(ids):
        yield start, ids[start:end]
        start, end = end, end + capacity


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_token: int,
                     id_column: str = "doc_id") -> DataFrame:
    """Stored pieces of all documents, numbered per task and length."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen, task = byte_level_encoder(vocabulary), defaultdict(int), TaskContext.get().partitionId()
        for rows in batches:
            out = []
            for doc, text in zip(rows["id"], rows["text"]):
                ids = np.append(np.array(encoder.encode(text or "", allowed_special="all"), dtype="<u4"),
                                np.array([end_token], dtype="<u4"))
                for piece, (start, part) in enumerate(cut(ids, capacity)):
                    out.append((doc, piece, start, len(part), part.tobytes(), task, seen[len(part)]))
                    seen[len(part)] += 1
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids", "task", "rank"]
                               ).astype({"doc_id": "Int64"})

    return stage(docs.select(F.col(id_column).cast("long").alias("id"), "text").mapInPandas(run, PIECES))


def pack(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
         id_column: str = "doc_id") -> DataFrame:
    """Pack the tokens of all documents into as few sequences of ``capacity`` as best-fit finds.

    ``vocabulary`` is the content of a byte-level BPE tokenizer file. Every row of ``docs`` is a
    document of its own, also if its id is NULL or repeated; it ends with ``end_token``, and a
    NULL or empty text is that token alone. Returns per piece: the id, piece number, start within
    the document, length, ids (little-endian unsigned 32-bit), sequence_id and offset. Within a
    sequence, pieces follow each other without gaps from 0. An empty table gives an empty result.
    """
    pieces = tokenized_pieces(docs, vocabulary, capacity, end_token, id_column)
    per_task = stage(pieces.groupBy("task", "length").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_packing(counts, capacity)  # one entry per length at most
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = if_small(stage(per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(rank), 2), dtype=np.int64)
        ranks, lengths = rank.to_numpy(), length.to_numpy()
        order = np.argsort(lengths, kind="stable")
        values, starts = np.unique(lengths[order], return_index=True)
        for value, at in zip(values.tolist(), np.split(order, starts[1:])):
            rows = plan[value]
            hit = np.searchsorted(rows[:, 0], ranks[at], side="right") - 1
            out[at, 0] = rows[hit, 1] + ranks[at] - rows[hit, 0]
            out[at, 1] = rows[hit, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = pieces.join(before, ["task", "length"]).withColumn("at", place("length", F.col("rank") + F.col("before")))
    return placed.select(F.col("doc_id").alias(id_column), "piece", "start", F.col("length").cast("long").alias("length"),
                         "ids", "at.sequence_id", "at.offset")


def run_best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in the packed sequences, with a checksum of its ids."""
    vocabulary = read_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    packed = pack(table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
