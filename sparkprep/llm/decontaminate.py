"""Benchmark passages in training texts, found through a positional inverted index.

The index is sharded by document: each row holds one document's postings (for
every benchmark term it uses, the word positions).  A query phrase starts from
the postings of its rarest term; those positions, shifted to where the phrase
would begin, are intersected with the shifted postings of the next rarest term,
and so on.  What is left after the last term are the exact occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.common import materialise, utf8

#: Words of a benchmark phrase.
WINDOW = 10
#: Words around a phrase's rarest term that must hold its other terms for a proximity match.
NEAR = 20
#: Benchmark words handled in one pass over the index; longer benchmarks take more passes.
BLOCK_WORDS = 2_000_000

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(_FOLD).split()


@dataclass
class Phrases:
    """The distinct word windows of a set of benchmark items."""

    terms: dict[bytes, int]
    words: np.ndarray  # windows x WINDOW term numbers, -1 after a short window
    items: list[list[str]]  # per window, the items that contain it


def phrases(items: list[tuple[str | None, bytes | None]], window: int = WINDOW) -> Phrases:
    """All windows of ``window`` consecutive words; a shorter item is one window."""
    terms: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set] = {}
    for name, text in items:
        ids = [terms.setdefault(w, len(terms)) for w in words(text)]
        for at in range(max(1, len(ids) - window + 1) if ids else 0):
            found.setdefault(tuple(ids[at:at + window]), set()).add(name)
    table = np.full((len(found), window), -1, np.int64)
    for row, key in enumerate(found):
        table[row, :len(key)] = key
    return Phrases(terms, table, [sorted(x for x in names if x is not None) for names in found.values()])


def build_index(docs: DataFrame, terms: dict[bytes, int], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The postings of ``terms`` in every document.

    One row per document: ``n_words``, the ``terms`` it uses in order, how many
    ``counts`` each has, and all their word ``positions``, term after term.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, used, counts, places = [], [], [], []
            for text in batch.column("text"):
                text = words(text.as_py())
                ids = np.fromiter((terms.get(w, -1) for w in text), np.int32, len(text))
                at = np.flatnonzero(ids >= 0).astype(np.int32)
                order = np.argsort(ids[at], kind="stable")
                keys, n = np.unique(ids[at], return_counts=True)
                length.append(len(text))
                used.append(keys)
                counts.append(n.astype(np.int32))
                places.append(at[order])
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(length, pa.int64()), pa.array(used, ints), pa.array(counts, ints),
                 pa.array(places, ints)], names=["id", "n_words", "terms", "counts", "positions"])

    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, n_words long, terms array<int>, "
                                "counts array<int>, positions array<int>")


def term_frequencies(index: DataFrame, n_terms: int) -> np.ndarray:
    """How often each term occurs in the whole index."""
    rows = (index.select(F.inline(F.arrays_zip("terms", "counts"))).groupBy("terms")
            .agg(F.sum("counts").alias("n")).collect())
    out = np.zeros(n_terms, np.int64)
    for row in rows:
        out[row.terms] = row.n
    return out


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def match(index: DataFrame, query: Phrases, frequency: np.ndarray, near: int = NEAR) -> DataFrame:
    """Documents with exact or near occurrences of the query's phrases.

    ``spans`` are the word ranges [from, to) that exact occurrences cover,
    ``items`` the items they belong to, and ``near_items`` those that have a
    window whose words all occur within ``near`` words of its rarest one, in any
    order.  Documents without either are left out.
    """
    table = query.words
    lengths = (table >= 0).sum(1)
    rarity = np.where(table >= 0, frequency[table], np.iinfo(np.int64).max)
    order = np.argsort(rarity, axis=1, kind="stable")
    by_rarest = np.argsort(table[np.arange(len(table)), order[:, 0]], kind="stable") if len(table) else np.empty(0, int)
    rarest = table[by_rarest, order[by_rarest, 0]]
    names = query.items

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(table) or not batch.num_rows:
                continue
            n_words = batch.column("n_words").to_numpy()
            starts = np.concatenate(([0], np.cumsum(n_words + near + 1)))  # the gap keeps phrases inside a document
            counts = _flat(batch.column("counts"))
            terms = np.repeat(_flat(batch.column("terms")), counts)
            sizes = np.diff(batch.column("positions").offsets.to_numpy())
            places = _flat(batch.column("positions")) + np.repeat(starts[:-1], sizes)
            scale = int(starts[-1]) + 1
            postings = np.sort(terms * scale + places)

            # every posting of a term that is the rarest of some windows, once for each of them
            low, high = np.searchsorted(rarest, terms), np.searchsorted(rarest, terms, "right")
            times = high - low
            within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            window = by_rarest[np.repeat(low, times) + within]
            anchor = np.repeat(places, times)
            start = anchor - order[window, 0]
            exact = np.ones(len(window), bool)
            close = np.ones(len(window), bool)
            for k in range(1, table.shape[1]):
                live = np.flatnonzero(close & (lengths[window] > k))
                offset = order[window[live], k]
                term = table[window[live], offset] * scale
                for hits, frm, to in ((exact, start[live] + offset, start[live] + offset),
                                      (close, np.maximum(anchor[live] - near, 0), anchor[live] + near)):
                    at = np.searchsorted(postings, term + frm)
                    ok = postings[np.minimum(at, len(postings) - 1)] <= term + to
                    hits[live] &= ok & (at < len(postings))
            doc = np.searchsorted(starts, anchor, "right") - 1
            result: dict[int, tuple[list, set, set]] = {}
            for d, w, s, e in zip(*(x[close].tolist() for x in (doc, window, start - starts[doc], exact)), strict=True):
                spans, items, nearby = result.setdefault(d, ([], set(), set()))
                nearby.update(names[w])
                if e:
                    spans.append((s, s + int(lengths[w])))
                    items.update(names[w])
            rows = sorted(result)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())),
                 pa.array([[{"s": a, "e": b} for a, b in _joined(result[d][0])] for d in rows],
                          pa.list_(pa.struct([("s", pa.int64()), ("e", pa.int64())]))),
                 pa.array([sorted(result[d][1]) for d in rows], pa.list_(pa.string())),
                 pa.array([sorted(result[d][2]) for d in rows], pa.list_(pa.string()))],
                names=["id", "spans", "items", "near_items"])

    return index.mapInArrow(run, f"id {dict(index.dtypes)['id']}, spans array<struct<s:long,e:long>>, "
                                 "items array<string>, near_items array<string>")


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _covered():
    """Words in the union of a document's sorted spans."""
    return F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda acc, x: F.struct((acc.n + F.greatest(x.e - F.greatest(x.s, acc.end), F.lit(0))).alias("n"),
                                F.greatest(acc.end, x.e).alias("end")), lambda acc: acc.n)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, near: int = NEAR,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document also stands in the benchmark.

    One row per document: ``n_words``, ``n_hit`` (words inside an exact
    occurrence of a benchmark window), the ``items`` they come from and the
    ``near_items`` found by proximity (exact ones included), sorted.  Null texts
    have no words, items without an id are found but not named, documents that
    share an id share their hits, and an empty benchmark hits nothing.  The
    benchmark is read in blocks of about ``block_words`` words, each one pass.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), utf8(item_text_col).alias("text"))
    total = items.select(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // (6 * block_words)))
    hits = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        query = phrases([(r.item, bytes(r.text)) for r in own.toLocalIterator()], window)
        index = materialise(build_index(docs, query.terms, id_col, text_col), "postings")
        found = match(index, query, term_frequencies(index, len(query.terms)), near)
        hits = found if hits is None else hits.unionByName(found)
    per_doc = hits.groupBy("id").agg(
        _covered().alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near_items")))).alias("near_items"))
    none = F.array().cast("array<string>")
    return (index.select("id", "n_words").join(per_doc, "id", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark window; rows without an id stay."""
    hit = contamination(docs, benchmark, id_col, text_col).filter("n_hit > 0").select(id_col)
    return docs.join(hit, id_col, "left_anti")
