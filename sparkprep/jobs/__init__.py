"""Ready-to-run jobs over a data folder.

Each job takes ``(spark, data_dir)``, reads the Parquet tables it needs from
``data_dir`` (``<table>.parquet``), runs one operator or flow of this library
and returns its result as a DataFrame.  Jobs that also produce files (cleaned
tables, catalogs, exports) write them into a fresh folder under the session's
shared folder (``spark.sparkprep.output.dir`` or ``spark.checkpoint.dir``).
"""
