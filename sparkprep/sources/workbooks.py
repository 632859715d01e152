"""Spreadsheet workbooks (.xlsx) read as long cells, many files at once.

Spark has no Excel source.  Files are listed and read by the ``binaryFile``
source, and each file's first worksheet is decoded in an Arrow batch with
the standard library's zip and XML modules (a workbook is a zip of XML
parts).  The first row holds the column names; every later row becomes
``row_no, col_name, value`` cells, which the cell functions of
:mod:`sparkprep.sources.sheets` type and pivot.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def first_sheet_cells(content: bytes) -> list[tuple[int, str, str | None]]:
    """``(row_no, col_name, value)`` of the first worksheet; row 1 is the header."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        book = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = book.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        data = ET.fromstring(z.read(path))
    grid: dict[int, dict[int, str | None]] = {}
    for row in data.iter(f"{{{_NS['m']}}}row"):
        for c in row.findall("m:c", _NS):
            letters, number = _REF.match(c.get("r")).groups()
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(c)
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text if v is not None else None
            grid.setdefault(int(number), {})[_column_index(letters)] = value
    if not grid:
        return []
    first = min(grid)
    header = grid[first]
    out = []
    for r in sorted(k for k in grid if k > first):
        for ci, name in header.items():
            if name is None:
                continue
            out.append((r - first, str(name), grid[r].get(ci)))
    return out


CELL_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("row_no", T.IntegerType()),
                            T.StructField("col_name", T.StringType()), T.StructField("value", T.StringType())])


def read_workbooks(spark: SparkSession, path: str, pattern: str = "*.[xX][lL][sS][xX]") -> DataFrame:
    """Long cells ``path, row_no, col_name, value`` of every workbook under
    ``path``; ``file_id`` is a stable hash of the path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern) \
        .option("recursiveFileLookup", "true").load(path).select("path", "content")

    def decode(batches):
        for pdf in batches:
            rows = []
            for p, content in zip(pdf["path"], pdf["content"]):
                rows += [(p, r, c, v) for r, c, v in first_sheet_cells(bytes(content))]
            yield pd.DataFrame(rows, columns=["path", "row_no", "col_name", "value"])

    cells = files.mapInPandas(decode, CELL_SCHEMA)
    return cells.withColumn("file_id", F.xxhash64("path"))
