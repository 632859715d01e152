"""A quality classifier that learns from whole documents which passages matter.

Attention-based multiple-instance learning: a document is a bag of passages of
64 words.  Each passage is encoded, gated attention weighs the passages, and the
weighted mean of their codes gives the document's score.  Only documents carry
labels; the weights of passages are learned from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.common import bounded_sample, utf8

PASSAGE_WORDS = 64
CODE = 16
#: Labelled documents that the model is fitted on, at most about.
FIT_ROWS = 8_000
EPOCHS = 30

# lower case, upper case, digit, space, line break, plain punctuation, other symbol, non-ASCII
_KIND = np.array([7 if b >= 128 else 0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else
                  4 if b in (10, 13) else 3 if b in (9, 11, 12, 32) else 5 if chr(b) in ".,;:?'\"()-" else 6
                  for b in range(256)])
FEATURES = 64 + 4


def passages(text: bytes | None) -> np.ndarray:
    """One row per passage: how often each pair of character kinds follows each other,
    and the shares of distinct and of immediately repeated words, word length and fullness.

    A text without words is one passage of zeros.
    """
    words = (text or b"").split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    kind = _KIND[np.frombuffer(text, np.uint8)]
    blank = (kind == 3) | (kind == 4)
    starts = ~blank & np.concatenate(([True], blank[:-1]))
    place = np.maximum(np.cumsum(starts) - 1, 0) // PASSAGE_WORDS
    n = (len(words) - 1) // PASSAGE_WORDS + 1
    pairs = np.bincount(place[:-1] * 64 + kind[:-1] * 8 + kind[1:], minlength=n * 64).reshape(n, 64).astype(np.float32)
    pairs = np.sqrt(pairs / np.maximum(pairs.sum(1, keepdims=True), 1))
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    of = np.arange(len(words)) // PASSAGE_WORDS
    size = np.bincount(of, minlength=n)
    distinct = np.bincount(np.unique(of * len(seen) + ids) // len(seen), minlength=n) / size
    again = np.bincount(of[1:][ids[1:] == ids[:-1]], minlength=n) / size
    length = np.bincount(place[~blank], minlength=n) / size / 10
    return np.column_stack((pairs, distinct, again, length, size / PASSAGE_WORDS)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(model: dict[str, np.ndarray], rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Codes, attention and scores of bags; ``starts`` has the first row of each."""
    sizes = np.diff(np.append(starts, len(rows)))
    code = np.tanh(rows @ model["encode"] + model["shift"])
    signal, gate = np.tanh(code @ model["signal"]), _sigmoid(code @ model["gate"])
    energy = (signal * gate) @ model["attend"]
    energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
    weight = energy / np.repeat(np.add.reduceat(energy, starts), sizes)
    bag = np.add.reduceat(weight[:, None] * code, starts)
    return {"code": code, "signal": signal, "gate": gate, "weight": weight, "bag": bag,
            "score": _sigmoid(bag @ model["judge"] + model["bias"][0])}


def _gradients(model: dict, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.diff(np.append(starts, len(rows)))
    f = _forward(model, rows, starts)
    miss = (f["score"] - labels) / len(labels)
    pull = np.repeat(miss, sizes)[:, None] * model["judge"]
    value = (pull * f["code"]).sum(1)
    energy = f["weight"] * (value - np.repeat(np.add.reduceat(f["weight"] * value, starts), sizes))
    inner = energy[:, None] * model["attend"]
    signal = inner * f["gate"] * (1 - f["signal"]**2)
    gate = inner * f["signal"] * f["gate"] * (1 - f["gate"])
    code = (f["weight"][:, None] * pull + signal @ model["signal"].T + gate @ model["gate"].T) * (1 - f["code"]**2)
    return {"encode": rows.T @ code, "shift": code.sum(0), "signal": f["code"].T @ signal, "gate": f["code"].T @ gate,
            "attend": (f["signal"] * f["gate"]).T @ energy, "judge": f["bag"].T @ miss, "bias": np.array([miss.sum()])}


def train(bags: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit the model by Adam on mini-batches of bags.

    Without bags the score is 0.5 everywhere; with labels of one kind only it
    tends to that kind.
    """
    rng = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape)

    model = {"encode": draw(FEATURES, CODE) * 2, "shift": np.zeros(CODE), "signal": draw(CODE, CODE),
             "gate": draw(CODE, CODE), "attend": draw(CODE), "judge": np.zeros(CODE), "bias": np.zeros(1)}
    first = {k: np.zeros_like(v) for k, v in model.items()}
    second = {k: np.zeros_like(v) for k, v in model.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 64):
            own = order[at:at + 64]
            sizes = [len(bags[i]) for i in own]
            grads = _gradients(model, np.concatenate([bags[i] for i in own]), np.cumsum([0, *sizes[:-1]]), labels[own])
            step += 1
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                rate = 0.01 / (1 + epoch / 5)
                model[k] = model[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", rows: int = FIT_ROWS) -> dict[str, np.ndarray]:
    """A model fitted on at most about ``rows`` of the labelled documents.

    Passages are computed where the texts lie; the driver gets their features.
    An id with several labels has the mean of them, null labels are left out.
    """
    marks = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
             .groupBy("id").agg(F.avg("label").alias("label")))
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [passages(x.as_py()).tobytes() for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(found, pa.binary())],
                                             names=["id", "label", "bag"])

    kind = dict(texts.dtypes)["id"]
    found = (texts.join(bounded_sample(marks, "id", rows), "id").select("id", "label", "text")
             .mapInArrow(run, f"id {kind}, label double, bag binary").toPandas().sort_values("id"))
    bags = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in found["bag"]]
    return train(bags, found["label"].to_numpy())


def score_quality(docs: DataFrame, model: dict[str, np.ndarray], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Each row's id and ``score``: the probability of label 1, from its whole text alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.empty(batch.num_rows)
            for at in range(0, batch.num_rows, 256):
                bags = [passages(x.as_py()) for x in batch.column("text").slice(at, 256)]
                starts = np.cumsum([0, *(len(x) for x in bags[:-1])])
                scores[at:at + 256] = _forward(model, np.concatenate(bags), starts)["score"]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, score double").withColumnRenamed("id", id_col)
