"""Jobs over a folder of input tables.

Every job is a function ``job(spark, tables_dir, ...) -> DataFrame`` that
reads the tables it needs from ``tables_dir`` and returns its result lazily;
jobs that also write files take the output location as an argument.
"""
