"""Phrases that hold together, mined from a sample and proved by full counts.

A sample proposes words and pairs that may be frequent.  A pass over all texts
then counts every phrase whose shorter parts were all proposed: the proposed ones
and their border, the shortest phrases beyond them.  A phrase of the border that
turns out frequent shows that the sample missed something.  Such phrases are
added, and an expansion pass counts all that they open up, at any length, which
closes the border.  The counts are exact whatever the sample held.

What is proposed reaches the tasks as a bitmap of fixed size.  Phrases that share
a bit are merely counted without need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.llm.common import materialise, utf8

#: Share of the rows that the sample takes.
SAMPLE = 0.1
#: Bits of the bitmap of proposed phrases: 8 MB.
BITS = 1 << 26
#: Bytes of text that a task counts at once, or one text if that is longer.
BLOCK_BYTES = 2_000_000
#: Phrases that leave a task in one batch.
BATCH_ROWS = 100_000
#: Bits per row of Spark's bitmap aggregate.
BUCKET = 32_768

#: Per byte: 0 inside a word, 1 between words, 2 between pieces of text.
_KIND = np.array([2 if b in b".,;:!?\n\x0b\x0c\r" else 1 if b in b" \t" else 0 for b in range(256)], np.uint8)
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    return (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _has(bits: np.ndarray | None, place: np.ndarray, otherwise: bool) -> np.ndarray:
    """Which places are set in ``bits``; without a bitmap all are ``otherwise``."""
    if bits is None:
        return np.full(len(place), otherwise)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


@dataclass
class _Grams:
    """The distinct phrases of one length in a block."""

    code: np.ndarray  # per word of the block: the phrase that starts there, or -1
    first: np.ndarray  # per phrase: a word of the block where it starts
    mark: np.ndarray  # its hash
    was: np.ndarray  # an earlier pass counted it and could extend it
    now: np.ndarray  # this pass may extend it


def _places(mark: np.ndarray) -> np.ndarray:
    return ((mark ^ (mark >> np.uint64(32))) & np.uint64(BITS - 1)).astype(np.int64)


def _hashes(values: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(values, categorize=False)


def _longer(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The hash of a phrase from those of its first and last words but one."""
    return _mix(left, right + np.uint64(size))


def _numbered(keys: np.ndarray, at: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct keys of the phrases that start at ``at``; also where each first stands."""
    found = pa.array(keys).dictionary_encode()
    codes = found.indices.to_numpy()
    code = np.full(n_words, -1, np.int64)
    code[at] = codes
    first = np.empty(len(found.dictionary), np.int64)
    first[codes[::-1]] = at[::-1]
    return code, first


def _count_block(texts: list[bytes], langs: list[bytes], longest: int, known: np.ndarray | None,
                 older: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Phrases of a block of texts as ``key`` (language, line feed, phrase) and ``n``; see ``count_phrases``."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    kind = _KIND[data]
    inside = kind == 0
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    n = len(starts)
    if not n:
        return
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    coded = pa.Array.from_buffers(
        pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(_FOLD[data[inside]])]).dictionary_encode()
    word, words = coded.indices.to_numpy(), coded.dictionary
    names, lang_of = np.unique(np.array(langs, object), return_inverse=True)
    lang = lang_of[np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")]
    prefix = pa.array([name + b"\n" for name in names], pa.binary())

    def rows(grams: _Grams, size: int, keep: np.ndarray) -> pa.RecordBatch:
        times = np.bincount(grams.code[grams.code >= 0], minlength=len(grams.first))[keep]
        at = grams.first[keep]
        parts = [prefix.take(pa.array(lang[at]))]
        for i in range(size):
            parts += [pa.scalar(b" "), words.take(pa.array(word[at + i]))] if i else [words.take(pa.array(word[at]))]
        return pa.RecordBatch.from_arrays(
            [pc.binary_join_element_wise(*parts, pa.scalar(b"")), pa.array(times, pa.int64())], names=["key", "n"])

    code, first = _numbered(lang * len(words) + word, np.arange(n), n)
    mark = _mix(_hashes(names)[lang[first]], _hashes(np.array(words.to_pylist(), object))[word[first]])
    shorter = _Grams(code, first, mark, _has(older, _places(mark), False), _has(known, _places(mark), True))
    if older is None:
        found, total = np.unique(lang, return_counts=True)
        yield pa.RecordBatch.from_arrays([prefix.take(pa.array(found)), pa.array(total, pa.int64())], names=["key", "n"])
        yield rows(shorter, 1, np.arange(len(first)))

    for size in range(2, longest + 1):
        open_at = np.append(shorter.code >= 0, False)
        open_at[:-1] &= shorter.now[shorter.code]
        at = np.flatnonzero(open_at[:n] & open_at[1:])
        at = at[at <= n - size]
        at = at[piece[at] == piece[at + size - 1]]
        if not len(at):
            return
        code, first = _numbered(shorter.code[at] * len(shorter.first) + shorter.code[at + 1], at, n)
        left, right = shorter.code[first], shorter.code[first + 1]
        mark = _longer(shorter.mark[left], shorter.mark[right], size)
        counted = shorter.was[left] & shorter.was[right]
        now = _has(known, _places(mark), True)
        if older is not None:
            now |= ~counted
        shorter = _Grams(code, first, mark, counted & _has(older, _places(mark), False), now)
        yield rows(shorter, size, np.flatnonzero(~counted))


def count_phrases(docs: DataFrame, longest: int, known: np.ndarray | None = None,
                  older: np.ndarray | None = None) -> DataFrame:
    """Count the phrases of ``docs`` (``lang`` and ``text``, both as bytes) whose shorter parts are all ``known``.

    Without ``known`` every phrase counts.  The first pass counts all words too,
    and under the empty phrase how many there are.  A pass after one with
    ``older`` phrases counts what that one has not, and all that may follow from
    it at any length, so that one such pass is enough.  Returns ``key`` (the
    language, a line feed and the phrase) and ``n``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, older))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(reach // BLOCK_BYTES)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                for found in _count_block(part.column("text").to_pylist(), part.column("lang").to_pylist(), longest, *shared.value):
                    for at in range(0, found.num_rows, BATCH_ROWS):
                        yield found.slice(at, BATCH_ROWS)

    return docs.mapInArrow(run, "key binary, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _bitmap(phrases: DataFrame, known: np.ndarray | None = None) -> np.ndarray:
    """The bitmap of ``phrases`` (``key``) together with those already ``known``."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list] = {}
            for key in batch.column("key").to_pylist():
                lang, phrase = key.rsplit(b"\n", 1)
                words = phrase.split(b" ")
                by_size.setdefault(len(words), []).append([lang, *words])
            for size, found in by_size.items():
                table = np.array(found, object)
                lang = _hashes(table[:, 0])
                marks = [_mix(lang, _hashes(table[:, i])) for i in range(1, size + 1)]
                for length in range(2, size + 1):
                    marks = [_longer(a, b, length) for a, b in zip(marks, marks[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(_places(marks[0]))], names=["place"])

    rows = phrases.select("key").mapInArrow(places, "place long").groupBy(F.expr(f"place div {BUCKET}").alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("place") % BUCKET).alias("bits"))
    bits = np.zeros(BITS // 8, np.uint8) if known is None else known.copy()
    for row in rows.toLocalIterator():
        at = row.bucket * BUCKET // 8
        bits[at:at + BUCKET // 8] |= np.frombuffer(bytes(row.bits), np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = 10,
                     longest: int = 3, sample: float = SAMPLE) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``min_count`` times or more in a language.

    Returns ``lang, phrase, size, n``; the empty phrase of size 0 counts all words
    of its language.  Phrases do not cross punctuation or line ends.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).cast("binary").alias("lang"),
                       utf8(text_col).alias("text"))
    phrase = F.substring_index(F.col("key").cast("string"), "\n", -1)
    size = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))

    def frequent(counts: DataFrame, least: int) -> DataFrame:
        return counts.withColumn("size", size).filter((F.col("n") >= least) | (F.col("size") == 0))

    proposed = count_phrases(rows.sample(sample, 7), longest - 1)
    known = _bitmap(frequent(proposed, max(2, int(min_count * sample * 0.8))).filter("size > 0"))
    found = materialise(frequent(count_phrases(rows, longest, known), min_count), "phrases")
    wider = _bitmap(found.filter((F.col("size") > 0) & (F.col("size") < longest)), known)
    if not np.array_equal(known, wider):
        found = found.unionByName(materialise(frequent(count_phrases(rows, longest, wider, known), min_count), "phrases"))
    key = F.col("key").cast("string")
    lang = F.substring(key, F.lit(1), F.length(key) - F.length(phrase) - 1)
    return found.select(lang.alias("lang"), phrase.alias("phrase"), "size", "n")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = 10, longest: int = 3,
                 top: int = 2000, inside_percent: int = 50, sample: float = SAMPLE) -> DataFrame:
    """The phrases of each language whose words occur together more than apart.

    A phrase that occurs ``a`` times and is cut in two parts that occur ``l`` and
    ``r`` times scores ``a * a / (l * r)`` in millionths, by its weakest cut.  A
    phrase is left out where a longer one around it has ``inside_percent`` of its
    occurrences or more.  Returns the ``top`` phrases of each language: ``lang,
    rank, phrase, a, l, r, n, score``; ``n`` counts the words of the language.  A
    null language is ``und``, a null text empty; rows that repeat count each time;
    other columns are ignored.
    """
    found = frequent_phrases(docs, lang_col, text_col, min_count, longest, sample)
    phrases = found.filter("size > 1")
    words = F.split("phrase", " ")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))))
    around = (phrases.filter("size > 2").select("lang", "n", F.explode(parts).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    alone = (phrases.join(around, ["lang", "phrase"], "left")
             .filter(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("n"))))

    cuts = alone.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "),
                             "right": F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " ")})
    known = found.filter("size > 0")
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    wide = "cast({} as decimal(20, 0))"  # products of counts may pass 64 bits
    score = F.expr(f"(1000000 * {wide.format('a')} * {wide.format('a')}) div ({wide.format('l')} * {wide.format('r')})")
    best = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
            .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    total = found.filter("size = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
