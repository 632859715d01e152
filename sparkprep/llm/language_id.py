"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters in
order.  A text gets the language whose profile puts the text's own most
frequent n-grams at the nearest ranks (out-of-place distance).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile, and the distance of an n-gram that a profile lacks.
PROFILE_SIZE = 400
#: N-grams that a task holds before it counts them.
HELD = 4_000_000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x32000)), bool, 0x32000)


def ngrams(text: str | None) -> np.ndarray:
    """All n-grams of one to three characters, packed into integers.

    Case is ignored; whatever is not a letter separates words and counts as one
    blank.  A text without letters has none.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.concatenate(([32], codes, [32]))
    letter = _letters()[np.minimum(codes, 0x31FFF)]
    if not letter.any():
        return np.empty(0, np.int64)
    codes = np.where(letter, codes, 32)[letter | np.concatenate(([True], letter[:-1]))]
    pairs = codes[:-1] << 21 | codes[1:]
    return np.concatenate((codes[codes != 32], pairs, pairs[:-1] << 21 | codes[2:]))


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by their code."""
    keys, counts = np.unique(grams, return_counts=True)
    return keys[np.lexsort((keys, -counts))[:size]]


def fit_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ranked n-grams of every language among the labelled rows of ``docs``.

    Counts are summed per task and then per n-gram; only the profiles reach the
    driver.  Rows without a label or without letters teach nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        waiting = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, grams in held.items():
                keys, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(keys), "gram": keys, "n": n})
            held.clear()

        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                grams = ngrams(text.as_py())
                held.setdefault(lang, []).append(grams)
                waiting += len(grams)
                if waiting >= HELD:
                    yield from flush()
                    waiting = 0
        yield from flush()

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = (labelled.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size)
    profiles: dict[str, list] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def identify(text: str | None, profiles: dict[str, tuple[np.ndarray, np.ndarray]], size: int) -> tuple[str, float]:
    """The nearest language and its closeness: 1 - distance / largest distance.

    ``profiles`` holds each language's n-grams in code order and their ranks.
    """
    own = ranked(ngrams(text), size)
    best = (UNKNOWN, 0.0)
    places = np.arange(len(own))
    for lang, (keys, ranks) in profiles.items() if len(own) else ():
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        apart = np.where(keys[at] == own, np.minimum(np.abs(ranks[at] - places), size), size)
        near = 1 - float(apart.mean()) / size
        if best[0] == UNKNOWN or near > best[1]:
            best = (lang, near)
    return best


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id",
                     text_col: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """Each row's id, ``lang_pred`` and ``score`` (0 to 1), from its whole text alone.

    A null text, a text without letters and every text when there are no
    profiles get ``und`` and 0.  Equal distances go to the first language in
    alphabetical order.
    """
    tables = {lang: (np.sort(grams), np.argsort(grams)) for lang, grams in sorted(profiles.items())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(text.as_py(), tables, size) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text",
                    lang_col: str = "lang", languages: set[str] | None = None) -> DataFrame:
    """``docs`` without the rows whose text has no recognisable language.

    With ``languages``, texts found to be in any other language go too.  Rows
    without a label in ``lang_col`` get the language found; given labels stay.
    Without profiles, only null texts and texts without a letter are dropped.
    """
    size = PROFILE_SIZE
    tables = {lang: (np.sort(grams), np.argsort(grams)) for lang, grams in sorted(profiles.items())}
    place = docs.columns.index(lang_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = batch.column(text_col), batch.column(place)
            if tables:
                found = [identify(text.as_py(), tables, size)[0] for text in texts]
                keep = [x != UNKNOWN and (languages is None or x in languages) for x in found]
                filled = [f if x is None else x for x, f in zip(labels.to_pylist(), found, strict=True)]
                batch = batch.set_column(place, batch.schema.field(place), pa.array(filled, labels.type))
            else:
                keep = [len(ngrams(text.as_py())) > 0 for text in texts]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
