"""BPE encoding and decoding of whole corpora with reuse of content-defined chunks.

A rolling hash over the last characters before a blank decides whether the text is cut there, so
equal passages are cut alike in whichever document they stand. A worker process encodes each distinct
chunk once and reuses its ids for all documents of its tasks. Where two chunks meet, the ids can differ from those
of the undivided text only if the tokenizer looks across the blank; such joins are encoded again
together with a growing neighbourhood until the ids agree with the joined ones.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.catalog import table
from tessera.llm.common import kept_by_worker
from tessera.llm.vocabulary import read_vocabulary, tokenizer, tokenizer_file

#: Out of 64 blanks, at how many a text is cut on average. Short chunks are reused most: words
#: recur far more often than passages do.
CUTS_OF_64 = 63
#: Distinct chunks whose ids a worker process keeps; beyond that it starts anew.
KEPT_CHUNKS = 1_000_000
#: From this first byte on, a character may combine with what stands before the blank.
MAY_COMBINE = 0xCC


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions of the blanks at which ``data`` (the bytes of a text) is cut.

    A blank qualifies if neither neighbour is white space; the hash of the four bytes before it
    then decides.
    """
    at = np.flatnonzero(data == 32)
    at = at[(at >= 4) & (at < len(data) - 1)]
    before = data[at - 1].astype(np.uint32)
    at, before = at[(before > 32) & (data[at + 1] > 32)], before[(before > 32) & (data[at + 1] > 32)]
    rolled = before
    for k in (2, 3, 4):
        rolled = rolled * np.uint32(0x01000193) + data[at - k]
    return at[(rolled * np.uint32(0x9E3779B1)) >> np.uint32(26) < CUTS_OF_64]


class ChunkEncoder:
    """Encodes texts by joining the ids of their chunks."""

    def __init__(self, content: str):
        self.tokenizer: Tokenizer = tokenizer(content)
        self.tokens = {i: token for token, i in self.tokenizer.get_vocab().items()}
        self.known: dict[bytes, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.int32)

    def learn(self, chunks: set[bytes]) -> None:
        new = list(chunks.difference(self.known))
        if len(self.known) + len(new) > KEPT_CHUNKS:
            self.known, new = {}, list(chunks)
        for i in range(0, len(new), 4096):
            part = new[i:i + 4096]
            made = self.tokenizer.encode_batch_fast([c.decode() for c in part], add_special_tokens=False)
            self.known.update(zip(part, (array("i", e.ids).tobytes() for e in made)))

    def repaired(self, chunks: list[bytes]) -> list[bytes]:
        """``chunks`` with those merged whose ids change when they are encoded together."""
        out = chunks[:1]
        for chunk in chunks[1:]:
            if chunk[1] >= MAY_COMBINE:
                both = out[-1] + chunk
                apart = np.concatenate([self.ids(out[-1].decode()), self.ids(chunk.decode())])
                if not np.array_equal(apart, self.ids(both.decode())):
                    out[-1] = both
                    continue
            out.append(chunk)
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = []
        for text in texts:
            data = text.encode()
            raw = np.frombuffer(data, dtype=np.uint8)
            at = cut_points(raw)
            edges = [0, *at.tolist(), len(data)]
            chunks = [data[a:b] for a, b in zip(edges, edges[1:])]
            cut.append(self.repaired(chunks) if len(at) and (raw[at + 1] >= MAY_COMBINE).any() else chunks)
        self.learn(set().union(*cut))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), dtype=np.int32) for chunks in cut]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)
        return [" ".join(map(self.tokens.__getitem__, x.tolist())) for x in ids]  # what such a tokenizer does


def encode_documents(docs: DataFrame, content: str, id_column: str = "doc_id") -> DataFrame:
    """The id, token ids and decoded text of every row.

    ``content`` is that of a tokenizer file. The ids are those that the tokenizer gives for the
    whole text without adding special tokens; ``decoded`` is the text it makes of them, special
    tokens included. NULL counts as the empty text, which has no ids and decodes to an empty text.
    Rows are independent of each other, so repeated rows and NULL ids are kept as they are.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept_by_worker(f"chunks {hash(content)}", lambda: ChunkEncoder(content))
        for rows in batches:
            for i in range(0, len(rows), 500):
                part = rows.iloc[i:i + 500]
                ids = encoder.encode([t or "" for t in part["text"]])
                text = encoder.decode(ids)
                yield pd.DataFrame({"id": part["id"].astype("Int64"), "ids": ids, "decoded": text})

    return docs.select(F.col(id_column).cast("long").alias("id"), "text").mapInPandas(
        run, "id long, ids array<int>, decoded string").withColumnRenamed("id", id_column)


def run_bpe_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of its decoded text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_documents(docs, read_vocabulary(tokenizer_file("word_bpe_49k.json")))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
