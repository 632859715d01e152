"""Token counts per section of a document, from one encoding of the whole document.

Tokens can reach over the border of two sections, so sections can't be encoded
one by one without changing the counts.  The whole text is encoded once, each
token's character span is joined with the sections' spans, and a token that
touches several sections goes to the one that holds most of its characters, to
the earlier one if they hold as many.  Sections therefore add up to the document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the text is split before byte pairs are merged; belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file's content, and the bytes of each of its tokens."""
    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    sizes[list(table.values())] = [len(x) for x in table]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def token_spans(text: str, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of every token; one that holds part of a character covers it."""
    encoder, sizes = encoding(ranks)
    ends = np.cumsum(sizes[encoder.encode_ordinary(text)])
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    char = np.cumsum((raw & 0xC0) != 0x80) - 1
    return char[np.concatenate(([0], ends[:-1]))] if len(ends) else ends, char[ends - 1] + 1


def attribute(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens per section.  ``borders`` has the sections' first characters, beginning with 0, and the end."""
    first = np.searchsorted(borders, starts, "right") - 1
    last = np.searchsorted(borders, ends - 1, "right") - 1
    for i in np.flatnonzero(last > first):
        cuts = borders[first[i]:last[i] + 2].clip(starts[i], ends[i])
        first[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(first, minlength=len(borders) - 1)


def lines(text: str) -> np.ndarray:
    """Section borders at line breaks; a break belongs to the line that it ends."""
    cuts = [0]
    while (at := text.find("\n", cuts[-1])) >= 0 and at + 1 < len(text):
        cuts.append(at + 1)
    return np.array([*cuts, len(text)])


def section_tokens(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every line of every document.

    One row per line: the id, ``section`` (from 0), ``start`` and ``end`` in
    characters, ``n_tokens``, and ``doc_tokens`` for the whole document.  A null
    or empty text is one empty section without tokens.  ``ranks`` is the content
    of a tokenizer's rank file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = []
                for text in part.column("text"):
                    text = text.as_py() or ""
                    borders = lines(text)
                    counts = attribute(*token_spans(text, ranks), borders) if text else np.zeros(1, np.int64)
                    found.append((borders, counts))
                sizes = [len(counts) for _, counts in found]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(np.repeat(np.arange(len(found)), sizes))),
                         pa.array(np.concatenate([np.arange(n) for n in sizes]), pa.int64()),
                         pa.array(np.concatenate([b[:-1] for b, _ in found]), pa.int64()),
                         pa.array(np.concatenate([b[1:] for b, _ in found]), pa.int64()),
                         pa.array(np.concatenate([c for _, c in found]), pa.int64()),
                         pa.array(np.repeat([int(c.sum()) for _, c in found], sizes), pa.int64())],
                        names=["id", "section", "start", "end", "n_tokens", "doc_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(run, f"id {kind}, section long, start long, end long, n_tokens long, doc_tokens long"
                           ).withColumnRenamed("id", id_col)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
