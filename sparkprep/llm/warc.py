"""WARC archives of captured pages, and their index merged from sorted runs.

Archives are written by Spark's text writer with the record end as separator, so
that writing is distributed, needs no local folder and survives lost executors.
Repeated payloads become revisit records that refer to the capture that keeps
the payload.  Each task that merges the index sorts what it receives into runs
and merges them with a loser tree by URL key and time.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size are always stored.
LEAST_SHARED = 1000
#: Captures per archive file, at most.
FILE_RECORDS = 20_000
END = "\r\n\r\n"
INDEX = ("page_id long, url_key string, captured_at string, record_type string, payload_bytes long, "
         "payload_digest string, refers_to long")


def _record(*headers: Column, block: Column) -> Column:
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *headers, F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(head, F.lit(END), block)


def write_archives(pages: DataFrame, path: str, crawl_start: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write one record per page into compressed archives under ``path``.

    Pages carry no capture time: they count as captured one per second in the
    order of their ids, from ``crawl_start`` (UTC).  Null html is an empty
    payload, a null URL is left out, line breaks in one are escaped.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(html_col), F.lit("")).alias("html"),
                        F.regexp_replace(F.regexp_replace(url_col, "\r", "%0D"), "\n", "%0A").alias("url"))
    rows = rows.withColumns({"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    keepers = (rows.filter(F.col("bytes") >= LEAST_SHARED).groupBy("digest", "bytes")
               .agg(F.max("page_id").alias("keeper")))
    rows = rows.join(keepers, ["digest", "bytes"], "left")
    revisit = F.col("keeper") != F.col("page_id")

    def urn(name: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.col(name), F.lit(">"))

    seconds = F.unix_timestamp(F.lit(crawl_start)) + F.coalesce("page_id", F.lit(0))
    common = [F.concat(F.lit("WARC-Record-ID: "), urn("page_id")),
              F.concat(F.lit("WARC-Date: "), F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
              F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest")]
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(END))
    record = F.when(revisit, _record(
        F.lit("WARC-Type: revisit"), *common, F.concat(F.lit("WARC-Refers-To: "), urn("keeper")),
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"), block=http)).otherwise(_record(
            F.lit("WARC-Type: response"), *common, F.lit("Content-Type: application/http;msgtype=response"),
            block=F.concat(http, "html")))
    (rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed archive, by their stated lengths."""
    at = 0
    while at < len(archive):
        head = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:head].decode().split("\r\n")[1:])
        at = head + 4 + int(fields["Content-Length"])
        yield fields, archive[head + 4:at]
        at += 4


def url_key(url: str | None) -> str:
    """A sortable key of a URL: reversed host, then path and query.

    Scheme, ``www`` and ``m`` hosts, port, fragment, tracking parameters, case and
    a closing slash don't count.
    """
    try:
        parts = urlsplit((url or "").strip())
        host = re.sub(r"^(www\d*|m)\.", "", parts.hostname or "")
    except ValueError:
        return (url or "").lower()
    query = "&".join(sorted(x for x in parts.query.split("&") if x and not x.startswith("utm_")))
    path = parts.path.rstrip("/") or "/"
    return f"{','.join(reversed(host.split('.')))}){path}{'?' + query if query else ''}".lower()


def _number(urn: str | None) -> int | None:
    found = re.search(r"(-?\d+)>$", urn or "")
    return int(found[1]) if found else None


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """An index entry per record of the archives under ``path``.

    Sizes and digests of stored payloads are taken from the payloads themselves;
    a revisit states those of the payload that it refers to.
    """
    names = [x.split()[0] for x in INDEX.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in records(gzip.decompress(content.as_py())):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    stored = fields["WARC-Type"] == "response"
                    rows.append((_number(fields.get("WARC-Record-ID")), url_key(fields.get("WARC-Target-URI")),
                                 fields["WARC-Date"], fields["WARC-Type"],
                                 len(payload) if stored else int(re.search(rb"Content-Length: (\d+)", head)[1]),
                                 hashlib.sha1(payload).hexdigest() if stored else fields["WARC-Payload-Digest"][5:],
                                 _number(fields.get("WARC-Refers-To"))))
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], pa.schema(
                    [(n, pa.int64() if t == "long" else pa.string()) for n, t in (x.split() for x in INDEX.split(", "))]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, INDEX)


def merge_runs(runs: list[list]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree; yields (run, place) in order, ties by run.

    Every inner node holds the run that lost there, so the next winner needs one
    comparison per level, on the path of the run that has moved on.
    """
    k = len(runs)
    place = [0] * k

    def before(a: int, b: int) -> bool:
        if place[a] == len(runs[a]) or place[b] == len(runs[b]):
            return place[b] == len(runs[b]) and (place[a] < len(runs[a]) or a < b)
        return (runs[a][place[a]], a) < (runs[b][place[b]], b)

    losers = [-1] * k

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if before(a, b) else (b, a)
        return winner

    winner = play(1) if k > 1 else 0
    while k and place[winner] < len(runs[winner]):
        yield winner, place[winner]
        place[winner] += 1
        node = (winner + k) // 2
        while node:
            if before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_index(index: DataFrame) -> DataFrame:
    """The capture histories: all entries ordered by URL key, then time, then page.

    Tasks own ranges of (key, time), so a URL with very many captures is spread
    over several.  What a task receives becomes one sorted run per batch.
    """
    keys = ["url_key", "captured_at", "page_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_runs = [b.take(pc.sort_indices(b, [(k, "ascending") for k in keys])) for b in batches if b.num_rows]
        if not sorted_runs:
            return
        order = [list(zip(b.column("url_key").to_pylist(), b.column("captured_at").to_pylist(),
                          (x or 0 for x in b.column("page_id").to_pylist()), strict=True)) for b in sorted_runs]
        first = np.cumsum([0, *(b.num_rows for b in sorted_runs)])
        merged = pa.array([int(first[r]) + i for r, i in merge_runs(order)], pa.int64())
        yield from pa.Table.from_batches(sorted_runs).take(merged).combine_chunks().to_batches(max_chunksize=10_000)

    return index.repartitionByRange(*keys).mapInArrow(run, INDEX)
