"""Principal component projection of wide numeric arrays.

The covariance matrix has a size fixed by the number of features d, not by
the rows.  It is accumulated in Arrow batches: every partition computes its
own X'X, column sums and count with numpy, a few rows at a time, emits them in row blocks, and a
grouped sum per block adds the partitions up; only the d x d result reaches
the driver, where a symmetric eigendecomposition gives the leading
components.  Components are signed so that each one's entry of largest
magnitude is positive (the first such entry on ties), and rows are projected
after centring, again in Arrow batches with a broadcast (d x k) matrix.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of X'X that are added up together.
BLOCK_ROWS = 64
#: Data rows that a task turns into doubles at once; an Arrow batch may hold 10,000.
SLICE = 256

_PARTIAL = T.StructType([T.StructField("task", T.IntegerType()), T.StructField("block", T.IntegerType()),
                         T.StructField("n", T.LongType()), T.StructField("data", T.BinaryType())])


def _slices(batches: Iterator[pa.RecordBatch], array_col: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Few rows at a time, with their arrays as a matrix of doubles."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            part = batch.slice(start, SLICE)
            flat = part.column(array_col).flatten().to_numpy(zero_copy_only=False)
            yield part, flat.astype(float).reshape(len(part), -1)


def covariance(df: DataFrame, array_col: str, d: int, fan_in: int = 32) -> tuple[np.ndarray, np.ndarray, int]:
    """(column means, sample covariance, row count) of a length-d array column.

    Every input task emits its d x d sums in row blocks.  They are added up in a
    tree: a group gets the same block of at most ``fan_in`` tasks, and the sums
    of the groups go on to the next level until one is left.
    """
    blocks = (d + BLOCK_ROWS - 1) // BLOCK_ROWS

    def partial(batches):
        task = TaskContext.get().partitionId()
        gram = np.zeros((d, d))
        sums = np.zeros(d)
        n = 0
        for _, x in _slices(batches, array_col):
            for top in range(0, d, BLOCK_ROWS):
                gram[top:top + BLOCK_ROWS] += x[:, top:top + BLOCK_ROWS].T @ x
            sums += x.sum(axis=0)
            n += len(x)
        for b in range(blocks + 1):
            data = sums if b == blocks else gram[b * BLOCK_ROWS:(b + 1) * BLOCK_ROWS]
            yield pa.RecordBatch.from_arrays([pa.array([task], pa.int32()), pa.array([b], pa.int32()), pa.array([n], pa.int64()),
                                              pa.array([data.tobytes()], pa.binary())], _PARTIAL.names)

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = None
        for raw in pdf["data"]:
            part = np.frombuffer(raw, dtype=float)
            total = part.copy() if total is None else total + part
        return pd.DataFrame({"task": [int(pdf["task"].iloc[0])], "block": [int(pdf["block"].iloc[0])], "n": [int(pdf["n"].sum())],
                             "data": [total.tobytes()]})

    rows = df.select(array_col)
    tasks = rows.rdd.getNumPartitions()
    sums = rows.mapInArrow(partial, _PARTIAL)
    while tasks > 0:
        sums = sums.withColumn("task", F.floor(F.col("task") / fan_in).cast("int"))
        sums = sums.groupBy("task", "block").applyInPandas(add, _PARTIAL)
        tasks = (tasks - 1) // fan_in
    summed = sums.collect()
    parts = {r["block"]: np.frombuffer(r["data"], dtype=float) for r in summed}
    n = next(r["n"] for r in summed if r["block"] == blocks)
    gram = np.concatenate([parts[b] for b in range(blocks)]).reshape(d, d)
    mean = parts[blocks] / max(n, 1)
    cov = (gram - n * np.outer(mean, mean)) / max(n - 1, 1)
    return mean, cov, n


def fit_pca(df: DataFrame, array_col: str, k: int, d: int) -> tuple[np.ndarray, np.ndarray]:
    """(column means, d x k matrix of the leading unit eigenvectors)."""
    mean, cov, _ = covariance(df, array_col, d)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    pc = vectors[:, order].copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return mean, pc


def project(df: DataFrame, array_col: str, mean: np.ndarray, pc: np.ndarray, keep: list,
            out: str = "components") -> DataFrame:
    """``keep`` columns plus the k projections of the centred array."""
    bc = df.sparkSession.sparkContext.broadcast((mean, pc))
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(out, T.ArrayType(T.DoubleType()))])

    def run(batches):
        m, p = bc.value
        for part, x in _slices(batches, array_col):
            values = (x - m) @ p
            ends = np.arange(len(part) + 1, dtype=np.int32) * p.shape[1]
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], pa.ListArray.from_arrays(ends, values.ravel())], [*keep, out])

    return df.select(*keep, array_col).mapInArrow(run, schema)


def reduce_dimensions(df: DataFrame, array_col: str, k: int, keep: list, length: int) -> DataFrame:
    """Project rows with exactly ``length`` values onto the ``k`` leading
    principal components of their sample covariance."""
    rows = df.where(F.size(array_col) == length)
    mean, pc = fit_pca(rows, array_col, k, length)
    return project(rows, array_col, mean, pc, keep)
