"""Jobs over file drops, spreadsheets, images and table folders."""

from __future__ import annotations

import os
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sparkprep.operators.catalog import catalog_files, lay_out_catalog
from sparkprep.session import fresh_dir, read_table, shared_dir
from sparkprep.sources import images, json_tables, sheets
from sparkprep.sources.folders import load_table_folder


def catalog_root(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "catalog")


def write_catalog(spark: SparkSession, listing, cells) -> str:
    """Write the catalog as a new ``run=`` partition under the catalog
    folder, and the file records laid out by class under ``files/run=``.
    Readers take the latest run, so a rerun replaces the previous catalog
    without deleting anything."""
    catalog = catalog_files(listing, cells)
    run = f"{time.time_ns():020d}-{os.urandom(3).hex()}"  # sorts by time whatever the local clock's zone
    root = catalog_root(spark)
    path = os.path.join(root, "catalog", f"run={run}")
    catalog.write.mode("error").parquet(path)
    lay_out_catalog(listing, spark.read.parquet(path), os.path.join(root, "files", f"run={run}"))
    return path


def latest_catalog(spark: SparkSession, root: str | None = None):
    """The most recent catalog written under ``root`` (partition discovery
    on ``run=``, so any file system works)."""
    runs = spark.read.parquet(os.path.join(root or catalog_root(spark), "catalog"))
    last = runs.agg(F.max("run")).first()[0]
    return runs.where(F.col("run") == last).drop("run")


def catalog_files_job(spark, data_dir):
    """Two-level catalog of the file drop, written with the files laid out by class."""
    listing = read_table(spark, data_dir, "file_listing")
    cells = read_table(spark, data_dir, "sheet_cells")
    return spark.read.parquet(write_catalog(spark, listing, cells))


def type_sheet_cells_job(spark, data_dir):
    """Spreadsheet cells trimmed, null tokens removed and numeric columns parsed."""
    return sheets.type_sheet_cells(read_table(spark, data_dir, "sheet_cells"))


def export_image_batch_job(spark, data_dir):
    """The first 20 well-formed images in height-width-channel order; the
    malformed records are written as a report."""
    records = read_table(spark, data_dir, "image_records")
    _, bad = images.split_malformed(records)
    bad.select("image_id", "label", F.size("pixels").alias("n_values")) \
        .write.mode("error").parquet(fresh_dir(spark, "malformed_images"))
    return images.image_batch(records, n=20)


def write_json_export_job(spark, data_dir):
    """Accounts exported as JSON and read back with the same types."""
    accounts = read_table(spark, data_dir, "accounts")
    path = json_tables.write_json(accounts, fresh_dir(spark, "accounts_json"))
    return json_tables.read_json(spark, path, accounts.schema)


def load_table_folder_job(spark, data_dir):
    """Row and column counts of every table in the data folder."""
    return load_table_folder(spark, data_dir)
