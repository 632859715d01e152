"""Workbooks, folder listings and column exclusion."""

import zipfile

# A minimal made-up workbook: one sheet, shared and inline strings, numbers.
WORKBOOK = {
    "[Content_Types].xml": "<Types xmlns='http://schemas.openxmlformats.org/package/2006/content-types'/>",
    "xl/workbook.xml": (
        "<workbook xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main' "
        "xmlns:r='http://schemas.openxmlformats.org/officeDocument/2006/relationships'>"
        "<sheets><sheet name='S' sheetId='1' r:id='rId1'/></sheets></workbook>"),
    "xl/_rels/workbook.xml.rels": (
        "<Relationships xmlns='http://schemas.openxmlformats.org/package/2006/relationships'>"
        "<Relationship Id='rId1' Type='worksheet' Target='worksheets/sheet1.xml'/></Relationships>"),
    "xl/sharedStrings.xml": (
        "<sst xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'>"
        "<si><t>id</t></si><si><t>name</t></si><si><t>score</t></si><si><t> Ann </t></si></sst>"),
    "xl/worksheets/sheet1.xml": (
        "<worksheet xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'><sheetData>"
        "<row r='1'><c r='A1' t='s'><v>0</v></c><c r='B1' t='s'><v>1</v></c><c r='C1' t='s'><v>2</v></c></row>"
        "<row r='2'><c r='A2'><v>1</v></c><c r='B2' t='s'><v>3</v></c><c r='C2'><v>2.5</v></c></row>"
        "<row r='3'><c r='A3'><v>2</v></c><c r='B3' t='inlineStr'><is><t>Bo</t></is></c></row>"
        "</sheetData></worksheet>"),
}


def test_binary_image_records(spark, tmp_path):
    from sparkprep.sources.images import image_batch, read_binary_records
    # Two made-up records of a 3 x 1 x 2 image: label byte, then 6 pixel bytes.
    (tmp_path / "batch.bin").write_bytes(bytes([7, 1, 2, 3, 4, 5, 6, 9, 10, 20, 30, 40, 50, 255, 1]))
    recs = read_binary_records(spark, str(tmp_path), label_bytes=1, pixel_bytes=6)
    got = sorted((r.record, r.label, list(r.pixels)) for r in recs.collect())
    assert got == [(0, 7, [1, 2, 3, 4, 5, 6]), (1, 9, [10, 20, 30, 40, 50, 255])]
    images = recs.withColumnRenamed("record", "image_id")
    hwc = image_batch(images, n=2, channels=3, height=1, width=2).orderBy("image_id").collect()
    assert list(hwc[0].pixels) == [1, 3, 5, 2, 4, 6]


def test_latest_catalog_replaces_earlier_runs(spark, sf001):
    from sparkprep.jobs.files import latest_catalog, write_catalog
    listing = spark.read.parquet(f"{sf001}/file_listing.parquet")
    cells = spark.read.parquet(f"{sf001}/sheet_cells.parquet")
    write_catalog(spark, listing.limit(5), cells)
    write_catalog(spark, listing, cells)
    assert latest_catalog(spark).count() == listing.where("not is_dir").count()
