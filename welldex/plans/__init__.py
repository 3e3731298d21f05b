"""End-to-end jobs over a folder of tables.

Each function here takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``catalog``, ``well_list``, ``report_files``, ``section_docs``,
stored as ``<name>.parquet``) and returns one result DataFrame.  Jobs that
publish files write them to a fresh folder under ``spark.checkpoint.dir``.
"""
