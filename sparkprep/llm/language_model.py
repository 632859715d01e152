"""Log-likelihood of whole documents under a recurrent language model.

The softmax is factored by word classes: a gated recurrent network predicts the
next word's class from everything before it, and a word's share of its class
comes from counts over the whole training part of the corpus.

* The most frequent words are classes of their own.
* Other frequent words are grouped by the kind of document they are typical of
  (documents are clustered by their frequent words; languages and formats
  separate) and by how frequent they are.
* All remaining words, unseen ones included, are grouped by their last letters.

Everything is learned from all training rows.  Texts are written once as word
numbers; clustering, counting, training and scoring read those.  Tasks train the
network on their own rows, and after each of a few turns their weights are averaged.

The frequent words, a bounded number, are known to every task.  Counts of the
others, which grow with the corpus, are joined to the documents that use them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.llm import gru
from sparkprep.llm.common import materialise, utf8

#: Words whose counts every task knows, at most.
FREQUENT = 200_000
#: Numbers of all other words: one for each possible pair of last bytes.
ENDINGS = 1 << 16
#: Words that are classes of their own, kinds of documents, and ends of frequency bands.
SINGLE = 40
KINDS = 8
BANDS = (1_000, 20_000)
#: The most frequent words, by which documents are clustered.
MARKERS = 100
#: Turns after which weights are averaged; each trains on its own share of the documents.
TURNS = 4
#: Tokens that a task trains on at a time.
BLOCK_TOKENS = 1_000_000
#: Tokens that a task should have in a turn at least; small corpora are trained on by fewer tasks.
TASK_TOKENS = 200_000


def words(text: bytes | None) -> list[bytes]:
    """Runs without white space, A-Z lower-cased."""
    return (text or b"").lower().split()


def count_words(docs: DataFrame, text_col: str = "text", held: int = 250_000) -> DataFrame:
    """How often each ``word`` (UTF-8) occurs; tasks add up their own counts first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                counts.update(words(text.as_py()))
                if len(counts) > held:
                    yield flush()
        yield flush()

    return (docs.select(utf8(text_col).alias("text")).mapInArrow(run, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def number_words(text: list[bytes], frequent: dict[bytes, int]) -> np.ndarray:
    """A frequent word's place in the vocabulary; any other word's last two bytes, counted from its end."""
    found = np.fromiter(map(frequent.get, text, repeat(-1)), np.int32, len(text))
    for i in np.flatnonzero(found < 0).tolist():
        found[i] = len(frequent) + int.from_bytes(text[i][-2:])
    return found


def _number_texts(docs: DataFrame, frequent: dict[bytes, int]) -> DataFrame:
    """``docs`` (id, text, learn, turn) with word numbers in place of texts, and the words outside the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                numbers, others = [], []
                for text in part.column("text"):
                    text = words(text.as_py())
                    found = number_words(text, frequent)
                    numbers.append(found.tobytes())
                    others.append(Counter(text[i] for i in np.flatnonzero(found >= len(frequent)).tolist()))
                ends = pa.array(np.cumsum([0, *map(len, others)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "learn", "turn")), pa.array(numbers, pa.binary()),
                     pa.ListArray.from_arrays(ends, pa.array([w for c in others for w in c], pa.binary())),
                     pa.ListArray.from_arrays(ends, pa.array([n for c in others for n in c.values()], pa.int64()))],
                    names=["id", "learn", "turn", "numbers", "word", "times"])

    kind = dict(docs.dtypes)["id"]
    return docs.mapInArrow(run, f"id {kind}, learn boolean, turn int, numbers binary, word array<binary>, times array<long>")


def _numbers(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.int32) for x in column]


def _markers(texts: list[np.ndarray]) -> np.ndarray:
    """Square roots of the shares of the most frequent words in each text; the last column is all others."""
    counts = np.stack([np.bincount(np.minimum(t, MARKERS), minlength=MARKERS + 1) for t in texts])
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _kinds(numbered: DataFrame) -> np.ndarray:
    """Centres of the kinds of documents, from all rows of ``numbered``, of which there must be one."""
    from pyspark.ml.clustering import KMeans  # here, so that tasks need not load it
    from pyspark.ml.functions import array_to_vector

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"marks": list(_markers(_numbers(batch.column("numbers"))))})

    rows = numbered.select("numbers").mapInArrow(run, "marks array<double>").select(array_to_vector("marks").alias("features"))
    return np.array(KMeans(k=KINDS, maxIter=10, seed=3).fit(rows).clusterCenters())


def _count_by_kind(numbered: DataFrame, centres: np.ndarray, size: int) -> np.ndarray:
    """How often each word number occurs in each kind of document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * KINDS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                texts = _numbers(batch.column("numbers").slice(at, 1000))
                kind = ((centres**2).sum(1) - 2 * _markers(texts) @ centres.T).argmin(1)
                cells, n = np.unique(np.concatenate([t.astype(np.int64) * KINDS + k for t, k in zip(texts, kind, strict=True)]),
                                     return_counts=True)
                total[cells] += n
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": total[cells]})

    found = numbered.select("numbers").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * KINDS)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(size, KINDS)


@dataclass
class Classes:
    """Where words belong; the last class is the end of a text."""

    word_class: np.ndarray  # by word number
    word_log: np.ndarray  # by word number, log10(count + 1); 0 outside the vocabulary
    size_log: np.ndarray  # per class, log10 of the counts that its words share

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """Classes of a text's tokens, its end included."""
        return np.append(self.word_class[numbers], np.uint8(len(self.size_log) - 1))


def build_classes(counts: np.ndarray, tails: list[tuple[bytes, int, int]], ends: int, by_kind: np.ndarray) -> Classes:
    """Classes from the frequent words' counts, the other words' (ending, tokens, words), and counts by kind of document."""
    typical = (by_kind / np.maximum(by_kind.sum(0), 1)).argmax(1)
    place = np.arange(len(counts))
    bands = len(BANDS) + 1
    first = SINGLE + KINDS * bands
    own = np.where(place < SINGLE, place, SINGLE + typical[:len(counts)] * bands + np.searchsorted(BANDS, place, "right"))
    word_class = np.concatenate((own, first + typical[len(counts):])).astype(np.uint8)
    size = np.bincount(own, counts + 1, first + KINDS + 1)
    size[first:first + KINDS] += 1  # any word never seen
    for ending, tokens, kinds in tails:
        size[word_class[len(counts) + int.from_bytes(ending)]] += tokens + kinds
    size[-1] = ends + 1
    word_log = np.concatenate((np.log10(counts + 1), np.zeros(ENDINGS)))
    return Classes(word_class, word_log, np.log10(np.maximum(size, 1)))


def _train(numbered: DataFrame, classes: Classes) -> dict[str, np.ndarray]:
    """Fit the network on all rows of ``numbered``: tasks train on their own, then their weights are averaged."""
    model = gru.new_model(len(classes.size_log))
    names = list(model)

    def share(given: dict[str, np.ndarray], high: float, low: float):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, texts, waiting, seen = given, [], 0, 0
            for batch in batches:
                for numbers in _numbers(batch.column("numbers")):
                    texts.append(classes.of(numbers))
                    waiting += len(texts[-1])
                    if waiting >= BLOCK_TOKENS:
                        own, texts, waiting, seen = gru.train(own, texts, high, low), [], 0, seen + waiting
            if seen + waiting:
                own = gru.train(own, texts, high, low)
                flat = np.concatenate([own[k].ravel() for k in names]).astype(np.float64) * (seen + waiting)
                yield pa.RecordBatch.from_pydict({"tokens": [seen + waiting], "weights": [flat.tobytes()]})
        return run

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = 0, 0.0
        for batch in batches:
            tokens += sum(batch.column("tokens").to_pylist())
            total = total + sum(np.frombuffer(x.as_buffer()) for x in batch.column("weights"))
        if tokens:
            yield pa.RecordBatch.from_pydict({"tokens": [tokens], "weights": [total.tobytes()]})

    kind = "tokens long, weights binary"
    for turn in range(TURNS):
        high, low = (0.0001 + 0.01 * (1 - t / TURNS) for t in (turn, turn + 1))
        trained = numbered.filter(F.col("turn") == turn).select("numbers").mapInArrow(share(model, high, low), kind)
        sums = trained.repartition(16).mapInArrow(add, kind).collect()
        if sums:
            mean = sum(np.frombuffer(r.weights) for r in sums) / sum(r.tokens for r in sums)
            ends = np.cumsum([model[k].size for k in names])[:-1]
            model = {k: w.reshape(model[k].shape).astype(np.float32) for k, w in zip(names, np.split(mean, ends), strict=True)}
    return model


def _least_frequent(vocabulary: DataFrame) -> int:
    """The smallest count, from two on, that at most ``FREQUENT`` words reach.

    Words that occur once stay outside: from them the network learns where new
    words stand.  Read from how many words have each count, of which there are few.
    """
    total, least = 0, 1 << 62
    for row in vocabulary.filter("n > 1").groupBy("n").agg(F.count(F.lit(1)).alias("kinds")).orderBy(F.desc("n")).toLocalIterator():
        total += row.kinds
        if total > FREQUENT:
            break
        least = row.n
    return least


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model that learns from the rows where ``learn`` holds.

    One row per input row: the id, ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in the training rows), ``train_tokens``, ``base_score``
    (log10 probability from token counts alone, each count plus one) and
    ``score`` (log10 probability under the model).  A null text has only its
    end.  Rows repeated under one id get one result each; their texts
    should be equal.  Without training rows
    both scores still follow the same formulas, with counts of zero.
    """
    training = docs.filter(learn)
    vocabulary = materialise(count_words(training, text_col), "vocabulary")
    ends = training.count()
    sizes = vocabulary.agg(F.sum("n"), F.count(F.lit(1))).first()
    n_train, n_words = (sizes[0] or 0) + ends, sizes[1] + (ends > 0)
    least = _least_frequent(vocabulary)
    found = vocabulary.filter(F.col("n") >= least).orderBy(F.desc("n"), "word").toArrow()
    rare = vocabulary.filter(F.col("n") < least)
    ending = F.substring("word", -2, 2)
    tails = [(bytes(r.ending), r.n, r.kinds) for r in rare.groupBy(F.when(F.length("word") < 2, F.col("word")).otherwise(ending).alias("ending"))
             .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).collect()]
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.pmod(F.xxhash64(F.col(id_col)), F.lit(TURNS)).cast("int").alias("turn"))
    numbered = materialise(_number_texts(rows, {w: i for i, w in enumerate(found["word"].to_pylist())}), "numbered")
    counts = found["n"].to_numpy()
    size = len(counts) + ENDINGS
    lessons = numbered.filter("learn").coalesce(1 + n_train // (TURNS * TASK_TOKENS))
    by_kind = _count_by_kind(lessons, _kinds(lessons), size) if ends else np.zeros((size, KINDS))
    classes = build_classes(counts, tails, ends, by_kind)
    model = _train(lessons, classes)
    base_log = float(np.log10(n_train + n_words + 1))
    end_log = float(np.log10(ends + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                texts = _numbers(part.column("numbers"))
                coded = [classes.of(t) for t in texts]
                seen = [int((t < len(counts)).sum()) + (ends > 0) for t in texts]
                logs = np.array([classes.word_log[t].sum() + end_log for t in texts])
                chosen = gru.log_likelihoods(model, coded) / np.log(10) - [classes.size_log[c].sum() for c in coded]
                sizes = np.array([len(c) for c in coded])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(seen, pa.int64()),
                     pa.array(logs - sizes * base_log, pa.float64()), pa.array(logs + chosen, pa.float64())],
                    names=["id", "n_tokens", "n_known", "base_score", "score"])

    kind = dict(rows.dtypes)["id"]
    scored = numbered.select("id", "numbers").mapInArrow(
        score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    rest = numbered.select("id", F.inline(F.arrays_zip("word", "times")))
    rest = (rest.join(rare, "word").groupBy("word", "id").agg(F.max("times").alias("times"), F.max("n").alias("n"))
            .groupBy("id")
            .agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log")))
    known, log = F.coalesce("known", F.lit(0)), F.coalesce("log", F.lit(0.0))
    return scored.join(rest, "id", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + known).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), (F.col("base_score") + log).alias("base_score"),
        (F.col("score") + log).alias("score"))
