"""A Merkle manifest of a data set: one root that proves every row, and a proof per row.

Rows are hashed into leaves and ordered inside their group; each group is a tree
of its own, and the groups' roots are the leaves of a last tree.  A level is built
by joining its nodes with their siblings, whose places follow from arithmetic
alone (for pairs the place with its last bit flipped, for wider runs the other
slots of the run); the node in the first slot of each run then emits the parent.
The way back down hands every node the siblings that its parent's proof needs.
Each level is written once, so no level is computed twice and lost executors cost
only their own part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.llm.common import materialise

#: A proof step: the digests before and after a node in its run, each joined into one string.
STEP = "struct<before:string,after:string>"


def digest(*parts: Column) -> Column:
    """SHA-256 in lower-case hex over the joined strings."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """The leaf of a row: every value behind its length in bytes, so that no two rows read alike."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(field, columns))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``at``, the place of each row in its ``tree``, and ``width``, the rows of that tree.

    Rows are sorted over ranges, so a tree of any size is spread over many
    tasks; only the counts per range and tree are summed up over the ranges.
    """
    ranged = (rows.withColumn("tie", F.monotonically_increasing_id())
              .repartitionByRange("tree", *order, "tie").sortWithinPartitions("tree", *order, "tie")
              .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()).drop("tie"))
    ranged = materialise(ranged, "merkle-order")
    counts = ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    ranges = Window.partitionBy("tree")
    counts = counts.select("tree", "part", F.sum("n").over(ranges).alias("width"),
                           (F.sum("n").over(ranges.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return (ranged.join(counts, ["tree", "part"])
            .withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift"))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add the ``step`` of each node: the digests before and after it in its run."""
    slot = F.col("at") % fanout
    joined, others = nodes, []
    for shift in range(1, fanout):
        # every node offers itself to the place ``shift`` slots on in its run; for pairs that is the other slot
        place = F.expr("at ^ 1") if fanout == 2 else F.col("at") - slot + (slot + shift) % fanout
        joined = joined.join(nodes.select("tree", place.alias("at"), F.col("digest").alias(f"other{shift}")), ["tree", "at"], "left")
        others.append(F.struct(((slot - shift + fanout) % fanout).alias("slot"), F.col(f"other{shift}").alias("digest")))
    known = F.array_sort(F.filter(F.array(*others), lambda o: o.digest.isNotNull()))

    def digests(keep) -> Column:
        return F.array_join(F.transform(F.filter(known, keep), lambda o: o.digest), "")

    step = F.struct(digests(lambda o: o.slot < slot).alias("before"), digests(lambda o: o.slot > slot).alias("after"))
    return joined.withColumn("step", step).drop(*[f"other{shift}" for shift in range(1, fanout)])


def _levels(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels with siblings, from the leaves up, and the roots (``tree, height, digest``)."""
    nodes, levels, roots = leaves, [], None
    tallest = leaves.agg(F.max("width")).first()[0] or 0
    while True:
        done = nodes.filter("width = 1").select("tree", F.lit(len(levels)).alias("height"), "digest")
        roots = done if roots is None else roots.unionByName(done)
        if tallest <= 1:
            return levels, materialise(roots, "merkle-roots")
        level = materialise(_with_siblings(nodes.filter("width > 1"), fanout), "merkle-level")
        levels.append(level)
        nodes = level.filter(F.col("at") % fanout == 0).select(
            "tree", F.expr(f"at div {fanout}").alias("at"), F.expr(f"(width + {fanout - 1}) div {fanout}").alias("width"),
            digest(F.col("step.before"), F.col("digest"), F.col("step.after")).alias("digest"))
        tallest = -(-tallest // fanout)


def _proofs(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with their ``proof``: the steps up to the tree's root, then those the root brings along.

    ``roots`` holds ``tree, height, subroot, proof``.
    """
    def top(height: int) -> DataFrame:
        return roots.filter(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("at"), "subroot", "proof")

    above = top(len(levels))
    for height in range(len(levels) - 1, -1, -1):
        level = levels[height] if height else levels[0].drop("width")
        parent = above.withColumnsRenamed({"at": "parent", "proof": "rest"})
        level = level.withColumn("parent", F.expr(f"at div {fanout}")).join(parent, ["tree", "parent"])
        level = level.withColumn("proof", F.concat(F.array("step"), "rest"))
        if height:
            above = level.select("tree", "at", "subroot", "proof").unionByName(top(height))
        else:
            above = level.drop("parent", "rest", "step")
    single = leaves.filter("width = 1").drop("width").join(top(0), ["tree", "at"])
    return above.unionByName(single) if levels else single


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step.before, node, step.after))


def proof_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s.before, s.after)), ""), 256)


def manifest(rows: DataFrame, columns: Sequence[str], group_col: str, order_col: str, fanout: int = 2,
             carry: Sequence[str] = ()) -> DataFrame:
    """The proof of every row of a table.

    One row per input row: ``order_col``, the ``carry`` columns, ``leaf`` (the
    digest of ``columns``), ``subroot`` (the root of the row's group), ``root``
    and ``proof``, the steps that lead from the leaf to the root (see ``fold``).
    Rows of a group stand in the order of ``order_col``, nulls first, ties in the
    order of their leaves; groups in the order of their names, null first.
    Columns of other names are ignored.  A run holds ``fanout`` nodes; the last
    one of a level may hold fewer and is hashed all the same.  An empty table
    gives no rows.
    """
    if fanout < 2:
        raise ValueError("a run holds two nodes at least")
    named = {"order_": F.col(order_col)} | {f"carry{i}_": F.col(c) for i, c in enumerate(carry)}
    group = F.col(group_col).cast("string")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
                         row_digest(*map(F.col, columns)).alias("digest"), *[c.alias(n) for n, c in named.items()])
    leaves = materialise(_numbered(materialise(leaves, "merkle-leaves"), ["order_", "digest"]), "merkle-numbered")
    levels, roots = _levels(leaves, fanout)

    groups = roots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group"), "height")
    groups = materialise(_numbered(groups, ["group"]), "merkle-groups")
    group_levels, root = _levels(groups, fanout)
    top = root.first()
    whole = root.select("tree", "height", F.col("digest").alias("subroot"), F.array().cast(f"array<{STEP}>").alias("proof"))
    group_proofs = _proofs(groups, group_levels, whole, fanout).select(
        F.col("group").alias("tree"), "height", F.col("digest").alias("subroot"), "proof")
    proofs = _proofs(leaves, levels, materialise(group_proofs, "merkle-group-proofs"), fanout)
    return proofs.select(F.col("order_").alias(order_col), *[F.col(f"carry{i}_").alias(c) for i, c in enumerate(carry)],
                         F.col("digest").alias("leaf"), "subroot", F.lit(top.digest if top else None).cast("string").alias("root"), "proof")
