"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same, usually fractional, number
of times.  Pairs of documents trade their fractions, each trade keeping the
pair's expected words, until one of the two is whole.  What a group of documents
leaves over, one fractional document per source, goes up a tree of groups until
one document per source is left, which is rounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.llm.common import materialise

WEIGHTS = (5.0, 2.0, 1.0)
#: A source gives at most this many times its own size.
MAX_REPEATS = 3.0
#: Documents, and later left-over documents, that one task pairs at a time.
GROUP_ROWS = 8192


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: float = MAX_REPEATS) -> DataFrame:
    """The words each source should give.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    code point order, null last, get the weights in turn and share the total
    size; none gives more than ``cap`` times its size, and what it can't give is
    shared by the others.

    Ordered by how early they meet their cap, a source is capped if its share,
    with all earlier ones capped, is too much for it; the largest such share per
    weight is the final one.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
    limit = F.col("source_size") * cap
    rows = sizes.withColumn("weight", weight)
    earlier = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    return (rows.withColumn("share", share).withColumn("share", F.max("share").over(every))
            .withColumn("target", F.least(limit, F.col("share") * F.col("weight")))
            .select("source", "source_size", "target"))


def _settle_outsize(size: np.ndarray, part: np.ndarray, chance: np.ndarray) -> int:
    """Settle the leading documents that the smaller ones could not balance in pairs.

    Trades with smaller documents move a large one's fraction by small random
    steps, which surely add up to enough only if the squares of their sizes add
    up to several times its own.  Where they don't, the large document is drawn at once and all smaller ones, which
    still have equal fractions, share the difference.  Returns how many were
    settled.
    """
    squares = np.cumsum((size**2)[::-1])[::-1] - size**2
    for i in range(len(size)):
        rest = size[i + 1:].sum()
        up, down = (1 - part[i]) * size[i], part[i] * size[i]
        if 16 * size[i]**2 <= squares[i] or not (up <= part[i] * rest and down <= (1 - part[i]) * rest):
            return i
        if chance[i] < part[i]:
            part[i + 1:] -= up / rest
            part[i] = 1
        else:
            part[i + 1:] += down / rest
            part[i] = 0
    return len(size)


def _settle_pairs(size: np.ndarray, part: np.ndarray, chance: np.ndarray) -> int:
    """Trade fractions between neighbours until one document is left open; its place or -1."""
    i = -1
    for j in range(len(size)):
        if not 0 < part[j] < 1:
            continue
        if i < 0:
            i = j
            continue
        ratio = size[j] / size[i]
        up = min(1 - part[i], part[j] * ratio)  # what i can gain from j, and what it can give
        down = min(part[i], (1 - part[j]) * ratio)
        move = up if chance[j] * (up + down) < down else -down
        part[i], part[j] = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (part[i] + move, part[j] - move / ratio))
        i = next((k for k in (j, i) if 0 < part[k] < 1), -1)
    return i


def settle(rows: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Make the documents of each source whole, but for one at most.

    Large documents go first, so that the one left over is small.  With ``last``
    it is rounded too, up with the probability of its fraction.
    """
    rows = rows.sort_values(["source", "size", "doc_id"], ascending=[True, False, True], na_position="last",
                            ignore_index=True)
    part, size = rows["part"].to_numpy(copy=True), rows["size"].to_numpy(float)
    chance = np.random.default_rng(seed).random(len(rows))
    source = pd.factorize(rows["source"], use_na_sentinel=False)[0]
    cuts = [0, *(np.flatnonzero(np.diff(source)) + 1).tolist(), len(rows)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        at = a + np.flatnonzero((part[a:b] > 0) & (part[a:b] < 1))
        own = part[at]
        done = _settle_outsize(size[at], own, chance[at]) if len(at) and np.ptp(own) == 0 else 0
        left = _settle_pairs(size[at[done:]], own[done:], chance[at[done:]])
        if last and left >= 0:
            own[done + left] = float(chance[at[0]] < own[done + left])
        part[at] = own
    return rows.assign(part=part)


def _level(rows: DataFrame, groups: int, seed: int) -> DataFrame:
    """One level of the tree: ``groups`` groups of documents, settled side by side."""
    def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return settle(part, abs(hash((seed, int(key[0])))) % 2**32, groups == 1)

    return rows.withColumn("grp", F.pmod("grp", F.lit(groups))).groupBy("grp").applyInPandas(run, rows.schema)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = WEIGHTS, cap: float = MAX_REPEATS, group_rows: int = GROUP_ROWS,
        seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    One row per input row: id, ``size`` (words), ``source_size``, ``target`` (its
    source's words in the mix), ``copies`` and ``taken`` (words taken, repeats
    counted).  A null text has no words and is never taken; a null source is a
    source of its own.  The same rows give the same mix on every run.
    """
    rows = materialise(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, cap)
    sources = sources.withColumnRenamed("source", "of")
    n = rows.count()
    groups = max(1, -(-n // group_rows))
    times = F.when(F.col("size") > 0, F.round(F.col("target") / F.col("source_size"), 12)).otherwise(0.0)
    level = (rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("whole", F.floor(times)).withColumn("part", times - F.floor(times))
             .withColumn("grp", F.pmod(F.xxhash64("doc_id", "size"), F.lit(groups))))
    done = None
    while True:
        level = materialise(_level(level, groups, seed + groups), "mix")
        settled = level if groups == 1 else level.filter("part in (0, 1)")
        done = settled if done is None else done.unionByName(settled)
        if groups == 1:
            break
        level, groups = level.filter("part not in (0, 1)"), -(-groups // 256)
    copies = (F.col("whole") + F.col("part")).cast("int")
    return done.select(F.col("doc_id").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
                       (copies * F.col("size")).cast("long").alias("taken"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it is taken, numbered by ``copy_no``."""
    copies = (mix(docs, id_col, text_col, source_col).groupBy(F.col(id_col).alias("_mix_id"))
              .agg(F.max("copies").alias("_copies")).filter("_copies > 0"))
    return (docs.join(copies, F.col(id_col).eqNullSafe(F.col("_mix_id")))
            .withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_mix_id", "_copies"))
