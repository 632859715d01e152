"""Credentials in texts, judged by how many owners share them.

Every text is searched for assignments to names such as ``password``, access key
ids and long hexadecimal numbers, and for other strings that look drawn at random.
The digest of each candidate is then counted over the whole corpus: by how many
owners and in how many repositories it occurs.  A string that many owners share is
an example from some manual; one that a single owner holds may be live.  Values
leave the reading task only as digests.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.common import materialise

#: Kinds of candidates in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
#: Owners that make a string an example.
COPIED_OWNERS = 3
#: Bits per character from which a string counts as drawn at random.
RANDOM_BITS = 3.5
#: Rows that hold one widely copied string are spread over this many keys.
SALTS = 32

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=.-])")
_MIXED = [re.compile(p) for p in ("[A-Z]", "[a-z]", "[0-9]")]

CANDIDATES = "array<struct<start:long,rank:int,end:long,digest:binary,random:boolean>>"


def entropy(value: str) -> float:
    """Bits per character, by the characters of the string itself."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) if value else 0.0


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, rank of the kind, end, value)`` of every candidate, in order.

    Matches of one kind do not overlap.  A string of the kind ``random`` mixes
    upper and lower case with digits and lies outside all other candidates.
    """
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    found.sort()
    others, at, reach = [], 0, 0
    for m in _RANDOM.finditer(text):
        while at < len(found) and found[at][0] < m.end():
            reach = max(reach, found[at][2])
            at += 1
        if reach <= m.start() and all(p.search(m[0]) for p in _MIXED) and entropy(m[0]) >= RANDOM_BITS:
            others.append((m.start(), 3, m.end(), m[0]))
    return sorted(found + others)


def _scan(rows: DataFrame) -> DataFrame:
    """The candidates of every text, with their values as digests."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()),
                                   ("digest", pa.binary()), ("random", pa.bool_())]))
        for batch in batches:
            found = [[{"start": s, "rank": k, "end": e, "digest": hashlib.sha256(v.encode()).digest()[:16],
                       "random": entropy(v) >= (RANDOM_BITS if k != 2 else RANDOM_BITS - 1)}
                      for s, k, e, v in candidates(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("repository"), batch.column("owner"), pa.array(found, kind)],
                names=["id", "repository", "owner", "found"])

    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, repository string, owner string, found {CANDIDATES}")


def owner_of(repository: Column) -> Column:
    """The owner in a name such as ``host/owner/name``; a name without a slash is its own owner."""
    return F.regexp_replace(repository, "/[^/]*$", "")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "source",
                 owner: Column | None = None, copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """Candidate credentials of every document.

    One row per input row: the id and ``spans``, sorted structs of ``start``,
    ``kind``, ``end`` (code points, end exclusive) and ``verdict``: ``copied`` if
    ``copied_owners`` owners or more hold the same string, else ``live`` if it
    looks drawn at random, else ``weak``.  Spans of the kind ``random`` are listed
    only where they are live; those of the other kinds always.  ``owner`` defaults
    to the repository's name up to its last slash; null owners and repositories
    count as one each.  A null text has no spans; other columns are ignored.
    """
    repository = F.coalesce(F.col(repository_col).cast("string"), F.lit(""))
    owner = owner_of(repository) if owner is None else F.coalesce(owner.cast("string"), F.lit(""))
    scanned = _scan(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), repository.alias("repository"),
                                owner.alias("owner"))).withColumn("row", F.monotonically_increasing_id())
    scanned = materialise(scanned, "secrets")

    each = scanned.select("id", "row", "repository", "owner", F.explode("found").alias("c"))
    # The holders of a string are combined before they are counted, so copies of one example stay few.
    copied = (ownership(each.select(F.col("c.digest").alias("digest"), "repository", "owner"))
              .filter(F.col("owners") >= copied_owners)
              .select("digest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.lit(True).alias("copied")))
    judged = (each.select("id", "row", "c", F.col("c.digest").alias("digest"), F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int").alias("salt"))
              .join(copied, ["digest", "salt"], "left"))
    verdict = F.when(F.col("copied"), "copied").when(F.col("c.random"), "live").otherwise("weak")
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("c.rank") + 1)
    span = F.struct(F.col("c.start").alias("start"), F.col("c.rank").alias("rank"), kind.alias("kind"),
                    F.col("c.end").alias("end"), verdict.alias("verdict"))
    spans = (judged.filter((F.col("c.rank") < KINDS.index("random")) | (verdict == "live"))
             .groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans")))
    listed = F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"), s.verdict.alias("verdict")))
    none = F.array().cast("array<struct<start:long,kind:string,end:long,verdict:string>>")
    some = F.size("found") > 0
    clean = scanned.filter(~some).select("id", none.alias("spans"))
    return (scanned.filter(some).select("id", "row").join(spans, "row", "left").select("id", F.coalesce(listed, none).alias("spans"))
            .unionByName(clean).withColumnRenamed("id", id_col))


def ownership(found: DataFrame) -> DataFrame:
    """By how many owners and in how many repositories each ``digest`` occurs."""
    return (found.groupBy("digest", "owner", "repository").agg(F.count(F.lit(1)).alias("times"))
            .groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("repositories"), F.sum("times").alias("times"))
            .groupBy("digest").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"),
                                   F.sum("times").alias("times")))
