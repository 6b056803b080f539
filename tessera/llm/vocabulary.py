"""Reading public tokenizer files inside tasks."""

from __future__ import annotations

import json
import os

import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level tokenizers of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The content of a tokenizer file, so that tasks need no access to the file itself."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer(content: str) -> Tokenizer:
    """A tokenizer without truncation, padding or threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    made = Tokenizer.from_str(content)
    made.no_truncation()
    made.no_padding()
    return made


def byte_level_encoder(content: str) -> tiktoken.Encoding:
    """An encoder that gives the ids of a byte-level BPE tokenizer file, several times faster.

    Token strings in the file write each byte as a printable character: printable bytes stand
    for themselves, the others for the characters from U+0100 on, in order.
    """
    spec = json.loads(content)
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
