"""Exact k-means on whole-number vectors, with the dimensions divided among tasks.

The vectors are stored as column blocks: a row holds some dimensions of a chunk of vectors. A task
needs the centroids' values in its own dimensions only. It computes what they add to each squared
distance; the parts are summed per chunk, and the nearest centroid wins. Every block then updates its
own dimensions of the centroids. All sums are whole numbers, so the result doesn't depend on how the
rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.session import stage

#: Dimensions in a column block.
BLOCK_WIDTH = 32
#: Values of a chunk of vectors over all dimensions; a chunk has one row at least.
CHUNK_VALUES = 1 << 19
SLICES = "chunk long, block int, ids array<long>, kind string, data binary"


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither NULL nor NaN nor an infinite value."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(usable, F.lit(False))


def steps(vector: Column, scale: int) -> Column:
    """A vector's components as whole numbers of steps, ``scale`` to 1, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def packed(values: np.ndarray) -> tuple[str, bytes]:
    """Whole numbers in the narrowest signed type that holds them all, and the type's name."""
    low, high = int(values.min(initial=0)), int(values.max(initial=0))
    kind = np.promote_types(np.min_scalar_type(min(low, -1)), np.min_scalar_type(-high - 1))
    return kind.str, np.ascontiguousarray(values, dtype=kind).tobytes()


def slices(vectors: DataFrame, dimensions: int, width: int) -> DataFrame:
    """``vectors`` (id, vector) as column blocks, stored so that chunks keep their numbers."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        rows = max(1, CHUNK_VALUES // dimensions)
        names = [c.split()[0] for c in SLICES.split(", ")]
        for batch in batches:
            ids = batch.column(0)
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            for at in range(0, len(ids), rows):
                for block, first in enumerate(range(0, dimensions, width)):
                    kind, data = packed(values[at:at + rows, first:first + width])
                    own = ids[at:at + rows].to_pylist() if block == 0 else None
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([chunk], pa.int64()), pa.array([block], pa.int32()),
                         pa.array([own], pa.list_(pa.int64())), pa.array([kind]), pa.array([data], pa.binary())], names)
                chunk += 1

    return stage(vectors.mapInArrow(cut, SLICES))


def with_centroids(blocks: DataFrame, centroids: DataFrame, width: int) -> DataFrame:
    """Each column block beside the centroids' values in its dimensions, centroid by centroid.

    The centroids are broadcast: their size is clusters x dimensions, whatever the number of rows.
    """
    ordered = F.sort_array(F.collect_list(F.struct("cluster", "position", "value")))
    own = (centroids.groupBy(F.expr(f"cast(position div {width} as int)").alias("block"))
           .agg(F.transform(ordered, lambda c: c["value"]).alias("own"), F.count_distinct("cluster").alias("k")))
    return blocks.join(F.broadcast(own), "block")


def partial_distances(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What a block's dimensions add to the squared distance of its vectors to each centroid."""
    for frame in frames:
        for row in frame.itertuples():
            centres = np.asarray(row.own, dtype=np.int64).reshape(row.k, -1)
            x = np.frombuffer(row.data, dtype=row.kind).reshape(-1, centres.shape[1]).astype(np.int64)
            part = (x * x).sum(1)[:, None] - 2 * (x @ centres.T) + (centres * centres).sum(1)
            kind, data = packed(part)
            yield pd.DataFrame({"chunk": [row.chunk], "ids": [row.ids], "k": [row.k], "kind": [kind], "part": [data]})


def nearest(parts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a chunk, the smaller number on ties, and its distance."""
    total = sum(np.frombuffer(p, dtype=kind).astype(np.int64) for p, kind in zip(parts["part"], parts["kind"]))
    total = total.reshape(-1, parts["k"].iloc[0])
    cluster = total.argmin(1)
    return cluster.astype(np.int32), total[np.arange(len(total)), cluster]


def chunk_clusters(parts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"chunk": parts["chunk"].iloc[:1], "clusters": [nearest(parts)[0].tobytes()]})


def vector_clusters(parts: pd.DataFrame) -> pd.DataFrame:
    cluster, distance = nearest(parts)
    return pd.DataFrame({"id": parts["ids"].dropna().iloc[0], "cluster": cluster, "distance": distance})


def block_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block and cluster, the sums of a task's vectors in the block's dimensions."""
    sums: dict[int, np.ndarray] = {}
    counts: dict[int, np.ndarray] = {}
    for frame in frames:
        for row in frame.itertuples():
            cluster = np.frombuffer(row.clusters, dtype=np.int32)
            x = np.frombuffer(row.data, dtype=row.kind).reshape(len(cluster), -1)
            own = sums.setdefault(row.block, np.zeros((row.k, x.shape[1]), dtype=np.int64))
            np.add.at(own, cluster, x)
            counts[row.block] = counts.get(row.block, 0) + np.bincount(cluster, minlength=row.k)
    for block, total in sums.items():
        cluster, offset = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"block": block, "cluster": cluster, "offset": offset, "total": total.ravel(),
                            "n": counts[block][cluster]}).query("n > 0")


def updated(blocks: DataFrame, assigned: DataFrame, centroids: DataFrame, width: int, clusters: int) -> DataFrame:
    """The centroids moved to the mean of their vectors, rounded down; those without any stay."""
    sums = (blocks.join(assigned, "chunk").withColumn("k", F.lit(clusters))
            .mapInPandas(block_sums, "block int, cluster int, offset int, total long, n long")
            .groupBy("cluster", (F.col("block") * width + F.col("offset")).alias("position"))
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    mean = F.expr("(total - pmod(total, n)) div n")
    return (centroids.join(sums, ["cluster", "position"], "left")
            .select("cluster", "position", F.coalesce(mean, "value").alias("value")))


def cluster_vectors(vectors: DataFrame, dimensions: int, clusters: int = 16, rounds: int = 3, seed: int = 1,
                    width: int = BLOCK_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Clusters ``vectors`` (id: long, vector: array of whole numbers) around ``clusters`` centroids.

    Returns the rows (id, cluster, distance: squared) and the final centroids (cluster, position,
    value), both stored. The first centroids are the vectors whose id, after the seed and a colon, has
    the smallest SHA-256; there are fewer if there are fewer vectors. Vectors that are NULL, of another
    length or hold a NULL take no part. Rows with one id are separate vectors. An empty table gives two
    empty ones. Squared distances must fit a 64-bit number.
    """
    usable = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull())
    vectors = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<long>").alias("vector")).where(usable)
    blocks = slices(vectors, dimensions, width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.select(order.alias("order"), "vector").orderBy("order", "vector").limit(clusters)
    numbered = first.withColumn("cluster", F.row_number().over(Window.orderBy("order", "vector")) - 1)
    centroids = stage(numbered.select("cluster", F.posexplode("vector").alias("position", "value")))
    for _ in range(rounds):
        parts = with_centroids(blocks, centroids, width).mapInPandas(
            partial_distances, "chunk long, ids array<long>, k int, kind string, part binary")
        assigned = parts.groupBy("chunk").applyInPandas(chunk_clusters, "chunk long, clusters binary")
        centroids = stage(updated(blocks, assigned, centroids, width, clusters))
    parts = with_centroids(blocks, centroids, width).mapInPandas(
        partial_distances, "chunk long, ids array<long>, k int, kind string, part binary")
    return stage(parts.groupBy("chunk").applyInPandas(vector_clusters, "id long, cluster int, distance long")), centroids


def run_centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster of 16, its distance, the spread of the clusters and their centroids' digests."""
    source = table(spark, data_dir, "embeddings").where(finite(F.col("embedding")) & (F.size("embedding") == 64))
    members, centroids = cluster_vectors(
        source.select(F.col("vec_id").alias("id"), steps(F.col("embedding"), 64).alias("vector")), dimensions=64)
    values = F.transform(F.sort_array(F.collect_list(F.struct("position", "value"))), lambda c: c["value"].cast("string"))
    digests = centroids.groupBy("cluster").agg(F.sha2(F.concat_ws(",", values), 256).alias("centroid_sha256"))
    spread = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    spread = spread.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return (members.join(F.broadcast(spread.join(digests, "cluster")), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
