"""Labelled image records stored as channel-major pixel lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def channel_major_to_hwc(pixels, channels: int, height: int, width: int):
    """Reorder a C x H x W list so that out[(h*W + w)*C + c] = in[c*H*W + h*W + w]."""
    plane = height * width
    return F.transform(F.sequence(F.lit(0), F.lit(channels * plane - 1)),
                       lambda k: F.element_at(pixels, (k % channels) * plane + F.floor(k / channels).cast("int") + 1))


def split_malformed(records: DataFrame, channels: int = 3, height: int = 32, width: int = 32):
    """(well-formed records, malformed records) by the pixel count."""
    ok = F.size("pixels") == channels * height * width
    return records.where(ok), records.where(~ok | F.col("pixels").isNull())


def image_batch(records: DataFrame, n: int = 20, channels: int = 3, height: int = 32,
                width: int = 32) -> DataFrame:
    """The ``n`` well-formed records with the smallest ids, with pixels in
    height x width x channel order.  The top-n runs before the reorder, so
    only the chosen records are transformed."""
    good, _ = split_malformed(records, channels, height, width)
    chosen = good.orderBy("image_id").limit(n)
    return chosen.select("image_id", "label",
                         channel_major_to_hwc(F.col("pixels"), channels, height, width)
                         .cast("array<smallint>").alias("pixels"))


RECORD_SCHEMA = "path string, record long, label int, pixels array<smallint>"


def read_binary_records(spark, path: str, label_bytes: int = 1, pixel_bytes: int = 3072,
                        pattern: str = "*.bin"):
    """Fixed-width binary image records (``label_bytes`` of label, the last
    one used, then ``pixel_bytes`` unsigned bytes) from every matching file:
    ``path, record, label, pixels``.  Files are split into records in Arrow
    batches; a trailing partial record is dropped."""
    import numpy as np
    import pandas as pd

    width = label_bytes + pixel_bytes
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).select("path", "content")

    def split(batches):
        for pdf in batches:
            out = []
            for p, content in zip(pdf["path"], pdf["content"]):
                raw = np.frombuffer(bytes(content), dtype=np.uint8)
                n = len(raw) // width
                recs = raw[: n * width].reshape(n, width)
                for i in range(n):
                    out.append((p, i, int(recs[i, label_bytes - 1]), recs[i, label_bytes:].astype(np.int16).tolist()))
            yield pd.DataFrame(out, columns=["path", "record", "label", "pixels"])

    return files.mapInPandas(split, RECORD_SCHEMA)
