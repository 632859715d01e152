"""Near-duplicate documents through an LSH forest of MinHash signatures.

Texts are sets of five-word shingles; each set has a signature of 64 minimum
hashes.  The forest keeps the signatures in several sorted orders, each starting
at another coordinate, so that similar documents stand next to each other.

* A region of an order is a run of signatures with a common prefix.  It starts
  at four coordinates (fewer for a lower similarity) and gets deeper wherever it holds too many documents.
* Inside a region, documents whose signatures agree well are put into one
  cluster, and so are neighbours by longest common prefix across its parts.
  A cluster is only a candidate: it may join what is not similar enough.
* The full shingle sets of each cluster then decide which documents are linked.

Documents with equal sets are one document to the forest.  A pair at a
similarity of 0.85 shares no region with probability (1 - 0.85^4)^16 = 7e-6.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.llm.common import materialise, utf8
from sparkprep.llm.components import connected_components

SHINGLE = 5
HASHES = 64
ORDERS = 16
#: Signatures compared with each other inside one region.
REGION_ROWS = 1024
#: Shingles of a cluster that one task compares at a time.
BLOCK_SHINGLES = 2_000_000
#: Percent of the union that two linked sets share, unless told otherwise.
SIMILAR = 85

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63],
                np.uint64)
_RNG = np.random.default_rng(20_240_229)
_SCALE = _RNG.integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _RNG.integers(0, 2**63, HASHES, np.uint64)


def depth_for(similar: int) -> int:
    """Coordinates that a region starts at, so that hardly any similar pair shares no region."""
    return max((d for d in range(1, HASHES // ORDERS + 1) if (1 - (similar / 100)**d)**ORDERS < 2e-5), default=1)


def agreement_for(similar: int) -> int:
    """Coordinates that must agree for a candidate: five standard deviations below what is expected."""
    share = similar / 100
    return max(1, int(HASHES * share - 5 * (HASHES * share * (1 - share))**0.5))


def shingles(text: bytes | None) -> np.ndarray:
    """The distinct five-word shingles of a text as sorted 64-bit hashes.

    A text of fewer words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total += (hashes[k:len(hashes) - size + 1 + k] ^ (hashes[k:len(hashes) - size + 1 + k] >> np.uint64(29))) * _ODD[k]
    return np.unique(total)


def signature(found: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over a set."""
    out = np.full(HASHES, 2**32 - 1, np.uint64)
    for at in range(0, len(found), 4096):
        out = np.minimum(out, ((found[at:at + 4096, None] * _SCALE + _SHIFT) >> np.uint64(32)).min(0))
    return out


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, a digest of the whole ``set`` and the ``signature``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, marks = [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                marks.append(signature(found).astype(">u4").tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(marks, pa.binary())], names=["id", "n_shingles", "set", "signature"])

    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, n_shingles long, set binary, signature binary")


def _runs(batches: Iterator[pa.RecordBatch], key: Callable[[pa.RecordBatch], list]) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys, across batch borders."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = key(batch)
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def _clusters(n: int, similar: Callable[[int], np.ndarray]) -> np.ndarray:
    """The first member of everyone's cluster; ``similar(i)`` flags the rows linked with row i.

    A row is looked up once, when its cluster is being built, so a dense cluster
    never lists its pairs.
    """
    root = np.full(n, -1)
    for seed in range(n):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        queue = [seed]
        while queue and (root < 0).any():
            new = np.flatnonzero(similar(queue.pop()) & (root < 0))
            root[new] = seed
            queue.extend(new.tolist())
    return root


def _regions(marks: np.ndarray, depth: int, most: int) -> Iterator[tuple[int, int, int]]:
    """Split a sorted run of signatures at ever deeper prefixes until each has ``most`` rows or fewer.

    Where whole signatures are equal, parts are cut by size.
    """
    stack = [(0, len(marks), depth)]
    while stack:
        a, b, depth = stack.pop()
        if b - a <= most or depth == marks.shape[1]:
            yield from ((x, min(x + most, b), depth) for x in range(a, b, most))
            continue
        cuts = a + np.flatnonzero(marks[a + 1:b, depth] != marks[a:b - 1, depth]) + 1
        edges = [a, *cuts.tolist(), b]
        stack += [(x, y, depth + 1) for x, y in zip(edges, edges[1:], strict=False)]


def _candidates(forest: DataFrame, similar: int) -> DataFrame:
    """Rows (id, other, region): each signature of a region with one of its candidate cluster.

    ``forest`` holds ids and signatures in the sorted orders.  An order's rows
    may be cut between tasks anywhere; a pair is missed only where it is cut in
    every order.
    """
    kind, most = dict(forest.dtypes)["id"], REGION_ROWS
    start, agree = depth_for(similar), agreement_for(similar)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, lambda b: [x[:1 + 4 * start] for x in b.column("place").to_pylist()]):
            if rows.num_rows < 2:
                continue
            places = rows.column("place").to_pylist()
            marks = np.frombuffer(b"".join(x[1:] for x in places), ">u4").reshape(len(places), HASHES)
            marks = marks.astype(np.uint32)
            ids = rows.column("id").combine_chunks()
            other, region = np.arange(len(places)), np.empty(len(places), object)
            for a, b, depth in _regions(marks, start, most):
                part = marks[a:b]
                region[a:b] = places[a][:1 + 4 * depth] + (b"" if depth < HASHES else a.to_bytes(4))
                if depth == HASHES:
                    other[a:b] = a
                else:
                    other[a:b] = a + _clusters(b - a, lambda i, part=part: (part == part[i]).sum(1) >= agree)
            near = np.flatnonzero((marks[1:] == marks[:-1]).sum(1) >= agree)
            rest = near[region[near] != region[near + 1]]
            take = np.concatenate((np.arange(len(places)), rest + 1))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(take)), ids.take(pa.array(np.concatenate((other, rest)))),
                 pa.array(region[take].tolist(), pa.binary())], names=["id", "other", "region"])

    return forest.mapInArrow(run, f"id {kind}, other {kind}, region binary")


def _forest(sets: DataFrame, depth: int) -> DataFrame:
    """Signatures in every sorted order, without those whose first coordinates nobody shares."""
    width = 4 * HASHES
    step = width // ORDERS
    order = F.explode(F.array(*[F.struct(F.lit(t).alias("order"), F.substring("signature", t * step + 1, 4 * depth).alias("prefix"))
                                for t in range(ORDERS)]))
    keys = sets.select("id", order.alias("k")).select("id", "k.order", "k.prefix")
    shared = keys.groupBy("order", "prefix").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    turned = F.expr(f"concat(unhex(lpad(hex(order), 2, '0')), substring(signature, order * {step} + 1, {width}), "
                    f"substring(signature, 1, order * {step}))")
    return keys.join(shared, ["order", "prefix"]).join(sets, "id").select("id", turned.alias("place"))


def linked(found: list[np.ndarray], percent: int) -> np.ndarray:
    """Components of sets whose intersection is at least ``percent`` of their union, as the first member's number."""
    sizes = np.array([len(x) for x in found])
    keys, codes = np.unique(np.concatenate(found), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))

    def similar(i: int) -> np.ndarray:
        mark = np.zeros(len(keys), np.int32)
        mark[codes[starts[i]:starts[i] + sizes[i]]] = 1
        both = np.add.reduceat(mark[codes], starts)
        return 100 * both >= percent * (sizes + sizes[i] - both)

    return _clusters(len(found), similar)


def _confirmed(texts: DataFrame, similar: int) -> DataFrame:
    """Links (id, other) inside each block, decided on whole shingle sets."""
    kind = dict(texts.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, lambda b: b.column("block").to_pylist()):
            if rows.num_rows < 2:
                continue
            root = linked([shingles(x.as_py()) for x in rows.column("text")], similar)
            ids = rows.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids, ids.take(pa.array(root))], names=["id", "other"])

    return (texts.repartition("block").sortWithinPartitions("block")
            .mapInArrow(run, f"id {kind}, other {kind}"))


def _centres(members: DataFrame) -> DataFrame:
    """For each ``component``, the ``id`` whose signature has most of what is common in its cluster."""
    coordinate = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(HASHES - 1)),
                                          lambda k: F.substring("signature", k * 4 + 1, F.lit(4)))).alias("k", "value")
    each = members.select("component", "id", coordinate)
    common = (each.groupBy("component", "k", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("component", "k").agg(F.max(F.struct("n", "value")).alias("top"))
              .select("component", "k", F.col("top.value").alias("value")))
    return (each.join(common, ["component", "k", "value"]).groupBy("component", "id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("component").agg(F.min(F.struct(-F.col("n"), F.col("id"))).alias("best"))
            .select("component", "best.id"))


def _across(members: DataFrame, texts: DataFrame, similar: int) -> DataFrame:
    """Rows (id, block): blocks that hold every pair of similar texts from different groups of a cluster.

    ``members`` has the ``component`` (cluster), ``id`` and ``group`` of each text.
    Shingles are put in one order, those of a single group first, then the rare
    ones.  The first shingle that two similar sets share stands so early in both
    that all the shingles they must share still fit behind it, so only texts with
    such a shingle are compared.  One of the two is outside the cluster's largest
    group, which is never paired with itself.
    """
    kind = dict(members.dtypes)["id"]
    sizes = members.groupBy("component", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = (sizes.groupBy("component").agg(F.max(F.struct("n", "group")).alias("top"), F.count(F.lit(1)).alias("groups"))
               .filter("groups > 1").select("component", F.col("top.group").alias("largest")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [shingles(x.as_py()) for x in part.column("text")]
                n = np.array([len(x) for x in found])
                rows = part.select(["component", "id", "group", "small"]).take(pa.array(np.repeat(np.arange(len(n)), n)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.repeat(n, n)), pa.array(np.concatenate(found).view(np.int64))],
                    names=["component", "id", "group", "small", "size", "shingle"])

    open_ = (members.join(largest, "component").withColumn("small", F.col("group") != F.col("largest"))
             .join(texts, "id").dropDuplicates(["id"]).select("component", "id", "group", "small", "text"))
    rows = materialise(open_.mapInArrow(run, f"component {kind}, id {kind}, group {kind}, small boolean, size long, shingle long"),
                       "shingles")
    spread = (rows.groupBy("component", "shingle")
              .agg(F.count(F.lit(1)).alias("n"), (F.min("group") != F.max("group")).alias("shared")))
    order = Window.partitionBy("component", "id").orderBy("shared", "n", "shingle")
    early = (rows.join(spread, ["component", "shingle"]).withColumn("rest", F.col("size") - F.row_number().over(order) + 1)
             .filter(F.col("shared") & (100 * F.col("rest") >= similar * F.col("size")))
             .select("component", "shingle", "id", "group", "small", "size", "rest"))
    early = materialise(early, "early")
    a, b = early.filter("small").alias("a"), early.alias("b")
    pairs = a.join(b, (F.col("a.component") == F.col("b.component")) & (F.col("a.shingle") == F.col("b.shingle"))
                   & (F.col("a.group") != F.col("b.group"))
                   & ((100 + similar) * F.least("a.rest", "b.rest") >= similar * (F.col("a.size") + F.col("b.size"))))
    pairs = materialise(pairs.select(F.col("a.id").alias("id"), F.col("b.id").alias("other")).distinct(), "pairs")
    parts = pairs.groupBy("id").agg(F.ceil(F.count(F.lit(1)) / REGION_ROWS).alias("parts"))
    block = F.concat_ws("/", F.col("id").cast("string"), F.pmod(F.xxhash64("other"), "parts")).cast("binary")
    blocks = pairs.join(parts, "id").select("id", "other", block.alias("block"))
    return blocks.select("id", "block").distinct().unionByName(blocks.select(F.col("other").alias("id"), "block"))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similar: int = SIMILAR) -> DataFrame:
    """The group of similar texts that each document belongs to.

    Two documents are linked when their shingle sets have a Jaccard similarity
    of at least ``similar`` percent.  One row per input row: the id, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept`` (whether that is its own).  Null, empty and blank texts have no
    shingles and stand alone.  Rows that share an id are one document.

    All links inside a candidate cluster are found, whatever its size.  One with
    more than ``BLOCK_SHINGLES`` shingles is too much for one task: it is first
    compared region by region, each region together with the cluster's centre,
    which joins most of it; then texts of the groups that remain are compared
    across groups.
    """
    marks = materialise(signatures(docs, id_col, text_col), "signatures")
    sets = materialise(marks.filter("n_shingles > 0 and id is not null").groupBy("set", "signature")
                       .agg(F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles")), "sets")
    forest = _forest(sets, depth_for(similar))
    candidates = materialise(_candidates(forest.repartitionByRange("place").sortWithinPartitions("place"), similar), "candidates")
    clusters = connected_components(candidates.select("id", "other"))
    named = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())
    named = materialise(named.join(sets.select(F.col("id").alias("node"), "n_shingles"), "node"), "clusters")
    large = named.groupBy("component").agg(F.sum("n_shingles").alias("total")).filter(F.col("total") > BLOCK_SHINGLES)
    whole = named.join(large, "component", "left_anti").select(
        F.col("node").alias("id"), F.col("component").cast("string").cast("binary").alias("block"))
    split = (named.join(large, "component", "left_semi").select("component", F.col("node").alias("id"))
             .join(candidates.select("id", F.col("region").alias("block")).distinct(), "id"))
    centres = _centres(split.select("component", "id").distinct().join(sets.select("id", "signature"), "id"))
    parts = split.select("id", "block").unionByName(
        split.select("component", "block").distinct().join(centres, "component").select("id", "block")).distinct()
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    groups = connected_components(_confirmed(whole.unionByName(parts).join(texts, "id"), similar))
    if not large.isEmpty():
        members = (split.select("component", "id").distinct().join(groups.toDF("id", "group"), "id", "left")
                   .withColumn("group", F.coalesce("group", "id")))
        across = _confirmed(_across(materialise(members, "members"), texts, similar).join(texts, "id"), similar)
        groups = connected_components(groups.toDF("id", "other").unionByName(across))
    groups = groups.toDF("first", "component_id")
    firsts = sets.select("set", F.col("id").alias("first")).join(groups, "first", "left")
    own = F.col("id")
    return (marks.select("id", "n_shingles", "set").join(firsts, "set", "left")
            .withColumn("component_id", F.coalesce("component_id", "first", own))
            .select(own.alias(id_col), "n_shingles", "component_id",
                    F.coalesce(own == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     similar: int = SIMILAR) -> DataFrame:
    """``docs`` with one document of each group of similar texts, the one with the smallest id."""
    gone = near_groups(docs, id_col, text_col, similar).filter("not kept").select(id_col)
    return docs.join(gone, id_col, "left_anti")
