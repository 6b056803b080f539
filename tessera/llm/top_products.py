"""Exact search for the vectors with the greatest inner products, with ball trees.

The vectors are dealt out to shards of bounded size; a task builds a ball tree over a shard. The queries
stream past every shard in blocks. No vector in a ball can score higher with a query than the ball's
centre does, plus its radius times the query's length. Leaves are visited in falling order of that bound
and skipped once it is below the worst score that the query still holds. Only the queries are copied, and
neither side passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.lloyd import finite, packed, steps
from tessera.session import stage

#: Vectors in a shard at most, about; a task holds one shard at a time.
SHARD_ROWS = 1 << 18
#: Vectors in a shard from which on more tasks get shards of their own, as far as there are cores.
WORTH_A_TASK = 1 << 12
#: Vectors that are stored, dealt out and, as queries, searched for together.
BLOCK_ROWS = 1 << 10
LEAF_ROWS = 1 << 9
BLOCKS = "block long, size int, kind string, data binary, ids binary"


@dataclass
class Ball:
    """A ball around the rows from ``low`` to ``high`` of a tree; one without parts is a leaf."""
    centre: np.ndarray
    radius: float
    low: int
    high: int
    parts: tuple[Ball, ...] = ()
    leaf: int = -1


class BallTree:
    """Rows (ids, vectors of whole numbers), put in an order in which near ones are neighbours."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.longest = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors, dtype=np.float64).max())
        self.leaves: list[Ball] = []
        self.top = self._ball(0, len(ids))
        self.least_ids = np.array([self.ids[leaf.low:leaf.high].min() for leaf in self.leaves])

    def _ball(self, low: int, high: int) -> Ball:
        x = self.vectors[low:high]
        centre = x.mean(0, dtype=np.float64)
        away = np.square(x - centre.astype(x.dtype)).sum(1)
        radius = float(np.sqrt(away.max()))
        if radius:  # equal rows have a ball without extent and an exact bound; others allow for rounding
            radius += 1e-5 * radius + 1e-6 * self.longest
        if high - low <= LEAF_ROWS:
            self.leaves.append(Ball(centre, radius, low, high, leaf=len(self.leaves)))
            return self.leaves[-1]
        # Cut across the line from the outermost row to the one farthest from it.
        one = x[away.argmax()]
        other = x[np.square(x - one).sum(1).argmax()]
        order = np.argsort(x @ (other - one), kind="stable")
        self.ids[low:high], self.vectors[low:high] = self.ids[low:high][order], x[order]
        middle = (low + high) // 2
        return Ball(centre, radius, low, high, (self._ball(low, middle), self._ball(middle, high)))

    def bounds(self, queries: np.ndarray, lengths: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """Per query and leaf, the highest score possible there; minus infinity if below ``worst``."""
        found = np.full((len(queries), len(self.leaves)), -np.inf)
        waiting = [(self.top, np.arange(len(queries)))]
        while waiting:
            ball, rows = waiting.pop()
            most = np.floor(queries[rows] @ ball.centre + lengths[rows] * ball.radius)
            rows, most = rows[most >= worst[rows]], most[most >= worst[rows]]
            if ball.leaf >= 0:
                found[rows, ball.leaf] = most
            elif len(rows):
                waiting.extend((part, rows) for part in ball.parts)
        return found


class Best:
    """The highest scores so far of a block of queries, best first; missing ones have an endless id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in further scores; of equal ones the smaller ids stay."""
        k = self.scores.shape[1]
        touched = np.unique(query)
        query = np.concatenate([np.repeat(touched, k), query])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, query))
        chosen = order[np.searchsorted(query[order], touched)[:, None] + np.arange(k)]
        self.scores[touched], self.ids[touched] = scores[chosen], ids[chosen]


def search(tree: BallTree, queries: np.ndarray, own: np.ndarray, best: Best) -> None:
    """Adds the tree's rows to the queries' best ones; rows with a query's own id don't count.

    Every query visits its most promising leaf, then the next two, the next four and so on. Queries
    that visit a leaf in the same turn are multiplied with it together.
    """
    queries = queries.astype(np.float64)
    lengths = np.sqrt(np.square(queries).sum(1))
    exact = np.float32 if tree.longest * lengths.max() < 2 ** 24 else np.float64
    bounds = tree.bounds(queries, lengths, best.scores[:, -1])
    queries, order, done = queries.astype(exact), np.argsort(-bounds, axis=1, kind="stable"), 0
    while done < len(tree.leaves):
        turn = order[:, done:2 * done + 1]
        most, worst, last = np.take_along_axis(bounds, turn, 1), best.scores[:, -1:], best.ids[:, -1:]
        wanted = (most > worst) | ((most == worst) & (tree.least_ids[turn] < last) & (most > -np.inf))
        query, leaves = np.nonzero(wanted)[0], turn[wanted]
        by_leaf = np.argsort(leaves, kind="stable")
        first = np.flatnonzero(np.diff(leaves[by_leaf], prepend=-1))
        for rows, leaf in zip(np.split(query[by_leaf], first[1:]), leaves[by_leaf][first]):
            ball = tree.leaves[leaf]
            ids, x = tree.ids[ball.low:ball.high], tree.vectors[ball.low:ball.high].astype(exact, copy=False)
            scores = queries[rows] @ x.T
            row, column = np.nonzero(scores >= best.scores[rows, -1:].astype(exact))
            score, row_id, at = scores[row, column].astype(np.float64), ids[column], rows[row]
            better = (score > best.scores[at, -1]) | (row_id < best.ids[at, -1])
            better &= row_id != own[at]
            if better.any():
                best.add(at[better], score[better], row_id[better])
        done = 2 * done + 1


def blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """The usable rows of ``vectors`` (id, vector) in blocks, stored so that a block keeps its rows."""
    usable = (F.col("id").isNotNull() & (F.size("vector") == dimensions)
              & F.forall("vector", lambda x: x.isNotNull()))
    rows = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<long>").alias("vector")).where(usable)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids = batch.column(0).to_numpy()
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            for at in range(0, len(ids), BLOCK_ROWS):
                kind, data = packed(values[at:at + BLOCK_ROWS])
                own = ids[at:at + BLOCK_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([len(own)], pa.int32()), pa.array([kind]),
                     pa.array([data], pa.binary()), pa.array([own.tobytes()], pa.binary())],
                    ["block", "size", "kind", "data", "ids"])
                number += 1

    return stage(rows.mapInArrow(cut, BLOCKS))


def top_products(vectors: DataFrame, queries: DataFrame, dimensions: int, k: int = 5) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the highest inner products.

    Both have the columns id (long) and vector (array of whole numbers). Returns query_id, rank from 1,
    id and score; of equal scores the smaller id comes first. Rows with the query's own id are left out.
    Rows take no part if the id or the vector is NULL, holds a NULL or has another length. Repeated rows
    of ``vectors`` count one by one, and repeated queries are answered one by one. Without rows on
    either side the result is empty. Scores must be below 2**53, so that they are exact.
    """
    stored, asked = blocks(vectors, dimensions), blocks(queries, dimensions)
    rows = stored.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-rows // SHARD_ROWS), min(-(-rows // WORTH_A_TASK), 2 * cores), 1)

    def answers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, ids, parts, tree = None, [], [], None
        for frame in frames:
            for row in frame.itertuples():
                if row.shard != shard:
                    shard, ids, parts, tree = row.shard, [], [], None
                own = np.frombuffer(row.ids, dtype=np.int64)
                x = np.frombuffer(row.data, dtype=row.kind).reshape(len(own), dimensions)
                if not row.asks:
                    ids.append(own)
                    parts.append(x)
                    continue
                if parts:
                    narrow = all(p.dtype.itemsize < 4 for p in parts)
                    tree = BallTree(np.concatenate(ids), np.concatenate(parts, dtype=np.float32 if narrow else np.float64))
                    ids, parts = [], []
                if tree is None:
                    continue
                best = Best(len(own), k)
                search(tree, x, own, best)
                query, place = np.nonzero(best.scores > -np.inf)
                yield pd.DataFrame({"block": row.block, "row": query, "query_id": own[query], "id": best.ids[query, place],
                                    "score": best.scores[query, place].astype(np.int64)})

    shard = F.pmod(F.xxhash64("block"), F.lit(shards)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    both = (stored.select("*", shard.alias("shard"), F.lit(False).alias("asks"))
            .unionByName(asked.select("*", copies.alias("shard"), F.lit(True).alias("asks"))))
    found = (both.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "asks", "block")
             .mapInPandas(answers, "block long, row int, query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("block", "row").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others."""
    source = table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    vectors = source.select(F.col("vec_id").alias("id"), steps(F.col("embedding"), 256).alias("vector"))
    found = top_products(vectors, vectors.where(F.col("id") % 50 == 0), dimensions=64, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
