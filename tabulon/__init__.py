"""tabulon: table wrangling, profiling and clustering on Spark.

Every operator is a plain function over DataFrames (``DataFrame -> DataFrame``
or ``DataFrame -> small fitted object``) that chains with ``df.transform``.
The heavy work always runs as Spark jobs; only aggregates of bounded size
(a few numbers per column, per cluster or per bin) ever reach the driver.

Sub-packages:

* ``sources``   -- declared schemas, Parquet/CSV/JDBC readers and writers,
                   the reusable extract cache.
* ``functions`` -- column-expression helpers (missing values, bins, tail
                   probabilities of test statistics).
* ``operators`` -- relational, profiling, feature, split, scaling,
                   outlier, distribution, statistics and k-means operators.
* ``plans``     -- the composed jobs of the housing, shopper and flower
                   workflows, each a function of ``(spark, data_dir)``.
* ``streaming`` -- incremental maintenance of keyed "latest" tables.
"""

__version__ = "0.1.0"
