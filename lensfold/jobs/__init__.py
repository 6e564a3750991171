"""Ready-made jobs over a folder holding the input tables.

Each job is a function ``job(spark, folder) -> DataFrame`` that reads the
Parquet tables it needs from ``folder`` (``image_files``, ``image_archives``,
``image_features``, ``models``), runs the library operators on them and
returns the result.  Jobs that store tables write them under a fresh folder
below the session's ``spark.checkpoint.dir``.

Where a job's result can be stated in SQL, a constant ``*_SQL`` beside it
computes the same result in DuckDB over views named after the tables; the
test suite compares the two.
"""
