"""tessera: linear algebra and click-through analytics as Spark DataFrame jobs.

Vectors, dense and sparse matrices and ad logs are held as ordinary Spark
tables. Every operator is a plain function from DataFrames to a DataFrame, so
Catalyst plans the joins, shuffles and aggregations and the same code runs on
a laptop or on a large cluster.

Sub-packages:

* ``functions`` -- column expressions (tab splitting, strict number parsing,
  seeded uniform values, referrer host normalisation, UTC calendar helpers).
* ``sources``   -- readers and writers for the Parquet tables and for
  tab-separated text files, plus shared scratch locations.
* ``operators`` -- reusable operators: dot products, cell matrices, dense
  products, click labelling and rates, sketches and iterative solvers.
* ``plans``     -- the jobs that run over a folder of input tables.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
