"""Near-duplicate detection with SimHash fingerprints and vantage-point trees.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its word shingles;
texts with few differing shingles differ in few bits. All pairs of distinct fingerprints within
a small Hamming distance are found exactly:

* The 64 bits are divided into bands. If two fingerprints differ in few bits, they differ in at
  most ``max_bits // bands`` of them within some band. A vantage-point tree per band, grown from a
  bounded sample, therefore needs only that small radius: each inner node holds a vantage
  fingerprint and the median distance to it within the band; the leaves are the shards.
* Every fingerprint goes to its own shard of each tree and, as the triangle inequality demands,
  across each boundary that a fingerprint within the radius could lie behind. Each close pair
  therefore meets in some shard, and pairs on far sides of a boundary are never compared.
* A shard with too many rows is compared block against block by several tasks.
* A task reports one link per fingerprint to the first of its group, not all pairs of the group;
  the links are then joined into connected components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import spare_name
from tessera.llm.graph import components
from tessera.session import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Bands of bits, each with a vantage-point tree of its own. With more bands than ``MAX_BITS`` two
#: linked fingerprints are equal in one of them, and no boundary needs to be crossed.
BANDS = 5
#: Fingerprints that the vantage-point trees are grown from, whatever the size of the corpus.
SAMPLE_ROWS = 20_000
#: Aimed-at and largest number of fingerprints compared at once by one task.
SHARD_ROWS = 2_000
BLOCK_ROWS = 8_000
#: Shingles whose bits are counted at once.
STEP = 1 << 16

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
UPPER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text; zero for a text without words.

    Letters A-Z are lower-cased. A text with fewer words than a shingle is one shingle. A bit
    is set if it is set in more than half of the shingle hashes, repeated shingles included.
    """
    words = WORD.findall((text or "").encode().translate(UPPER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    pairs = zip(starts[:len(words) - span].tolist(), ends[span:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in pairs], dtype=">u8")
    ones = sum(np.unpackbits(hashes[i:i + STEP].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
               for i in range(0, len(hashes), STEP))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a signed 64-bit fingerprint ``fp`` in place of ``text``; other columns pass through."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in rows.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*map(rows.column, others), pa.array(prints.view(np.int64))],
                                             names=[*others, "fp"])

    return docs.mapInArrow(run, docs.select(*others, F.lit(0).cast("long").alias("fp")).schema)


def distances(prints: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints ^ other)


def grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> tuple | None:
    """(vantage, median distance, inner tree, outer tree), or None for a leaf.

    Of a few candidates, the vantage with the widest spread of distances prunes best.
    """
    if depth == 0 or len(sample) < 8:
        return None
    tried = rng.choice(sample, 16)
    vantage = max(tried, key=lambda v: distances(sample, v).std())
    away = distances(sample, vantage)
    middle = int(np.median(away))
    if middle == away.max():
        middle -= 1
    inner = away <= middle
    if inner.all() or not inner.any():
        return None
    return vantage, middle, grow_tree(sample[inner], depth - 1, rng), grow_tree(sample[~inner], depth - 1, rng)


def route(tree: tuple | None, prints: np.ndarray, max_bits: int) -> list[tuple[int, np.ndarray]]:
    """Shard numbers with the row numbers that belong there.

    A row on the inner side is also sent across, as a guest, if a row behind the boundary can
    be within ``max_bits``; guests meet the rows of both sides wherever they are close enough.
    """
    found = []
    work = [(tree, 1, np.arange(len(prints)), np.zeros(len(prints), dtype=bool))]
    while work:
        node, number, rows, guest = work.pop()
        if not len(rows):
            continue
        if node is None:
            found.append((number, rows))
            continue
        vantage, middle, inner, outer = node
        away = distances(prints[rows], vantage).astype(np.int64)
        inside = away <= middle
        near_in, near_out = away <= middle + max_bits, away > middle - max_bits
        to_inner = np.where(guest, near_in, inside)
        to_outer = np.where(guest, near_out, ~inside | near_out)
        work.append((inner, 2 * number, rows[to_inner], guest[to_inner]))
        work.append((outer, 2 * number + 1, rows[to_outer], (guest | inside)[to_outer]))
    return found


def local_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and, for each, the first row of its group within this set.

    Rows without a neighbour are left out. A group is followed from row to row, so memory
    stays in proportion to the rows, however many of them are alike.
    """
    step = max(1, 4_000_000 // max(1, len(prints)))
    degree = np.concatenate([(distances(prints[i:i + step, None], prints) <= max_bits).sum(1)
                             for i in range(0, len(prints), step)])
    left = np.flatnonzero(degree > 1)
    nodes, roots = [], []
    while len(left):
        root, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            hit = np.zeros(len(left), dtype=bool)
            for i in range(0, len(front), step):
                hit |= (distances(prints[front[i:i + step], None], prints[left]) <= max_bits).any(0)
            front, left = left[hit], left[~hit]
            nodes.append(front)
            roots.append(np.full(len(front), root))
    none = [np.zeros(0, dtype=np.int64)]
    return np.concatenate(nodes or none), np.concatenate(roots or none)


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` bits.

    ``distinct`` must be a stored table. Two fingerprints are connected by links exactly if a
    chain of fingerprints, each within ``max_bits`` of the next, leads from one to the other.
    """
    rows = distinct.count()
    sample = np.array([r.fp for r in distinct.sample(min(1.0, SAMPLE_ROWS / max(1, rows)), seed=7)
                       .limit(2 * SAMPLE_ROWS).collect()], dtype=np.int64).view(np.uint64)
    depth = min(int(np.log2(SAMPLE_ROWS / 8)), max(0, int(np.ceil(np.log2(max(1, rows) / SHARD_ROWS)))))
    rng = np.random.default_rng(7)
    edges = [64 * b // BANDS for b in range(BANDS + 1)]
    masks = [np.uint64((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    trees = [grow_tree(sample & mask, depth, rng) for mask in masks]

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            prints = part["fp"].to_numpy(np.int64)
            for band, (mask, tree) in enumerate(zip(masks, trees)):
                for shard, at in route(tree, prints.view(np.uint64) & mask, max_bits // BANDS):
                    yield pd.DataFrame({"shard": shard * BANDS + band, "fp": prints[at]})

    routed = stage(distinct.select("fp").mapInPandas(spread, "shard long, fp long"))
    # a shard above the block size is cut into g blocks, and every two blocks meet in one cell
    sizes = routed.groupBy("shard").agg(F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).cast("int").alias("g"))
    block = F.pmod(F.xxhash64("fp"), F.col("g")).cast("int")
    cells = (routed.join(sizes, "shard").withColumn("mine", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("g") - 1)))
             .select("shard", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "fp"))

    def link(part: pd.DataFrame) -> pd.DataFrame:
        prints = np.unique(part["fp"].to_numpy(np.int64))
        nodes, roots = local_links(prints.view(np.uint64), max_bits)
        return pd.DataFrame({"a": prints[nodes], "b": prints[roots]})

    # small rows with much work each: keep all tasks that the session asks for
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (cells.repartition(tasks, "shard", "i", "j").groupBy("shard", "i", "j")
            .applyInPandas(link, "a long, b long"))


def group_roots(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``distinct``, a stored table of distinct fingerprints ``fp``, with the ``root`` of each one's group."""
    links = components(near_links(distinct, max_bits))
    return distinct.join(links, distinct["fp"] == links["node"], "left").select(
        *map(distinct.__getitem__, distinct.columns), F.coalesce("root", "fp").alias("root"))


def near_groups(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    Rows are in one component if a chain of fingerprints, each within ``max_bits`` bits of the
    next, joins them; component_id is the smallest id in it. NULL and blank texts have
    fingerprint zero and are linked like any other. Rows with repeated ids are kept; a NULL id
    never names a component unless all its ids are NULL. An empty table gives an empty result.
    """
    prints = stage(fingerprints(docs.select(F.col(id_column).cast("long").alias("id"), "text"), shingle_words))
    distinct = stage(prints.groupBy("fp").agg(F.min("id").alias("first_id")))
    named = group_roots(distinct, max_bits)
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    member = stage(named.join(smallest, "root").select("fp", "component_id"))
    return prints.join(member, "fp").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: the one with the smallest id.

    Among rows that share that id, and in groups whose ids are all NULL, the smallest text hash
    decides. Rows of different groups never replace each other, whatever their ids.
    """
    text_hash = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    prints = fingerprints(docs.select(F.col(id_column).cast("long").alias("id"), text_hash.alias("text_hash"), "text"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash"))
    distinct = stage(prints.groupBy("fp").agg(first.alias("first")))
    stays = group_roots(distinct).groupBy("root").agg(F.min("first").alias("first")).select(
        F.col("first.id").alias("stay_id"), F.col("first.text_hash").alias("stay_text"))
    mark = spare_name(docs, "text_hash")
    return (docs.withColumn(mark, text_hash)
            .join(stays, docs[id_column].eqNullSafe(stays["stay_id"]) & (F.col(mark) == stays["stay_text"]), "left_semi")
            .dropDuplicates([id_column, mark]).drop(mark))


def run_simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_groups(table(spark, data_dir, "documents").select("doc_id", "text"))
