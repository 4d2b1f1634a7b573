"""corpuskit: composable PySpark operators for mining collections of short posts.

Row-wise work is expressed as ``Column -> Column`` functions (``corpuskit.functions``),
table work as ``DataFrame -> DataFrame`` operators (``corpuskit.operators``), and whole
jobs from raw tables to results as ``(spark, data_dir) -> DataFrame`` plans
(``corpuskit.plans``).  Continuous variants of the ingest and counting jobs live in
``corpuskit.streaming``.  Everything runs on Spark SQL and MLlib; nothing is collected
to the driver that grows with the corpus.
"""

__version__ = "0.1.0"
