"""Predefined queries and jobs over a dataset directory (see ``hearthlift.sources.dataset``).

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that save tables, exports
or models write them to a new directory under ``spark.checkpoint.dir``; to choose names and paths, call the job
in ``hearthlift.plans`` or ``hearthlift.streaming`` instead. Where a query can be expressed in SQL, the module
``<topic>_sql`` holds a DuckDB reference implementation, and the tests compare the two.
"""
