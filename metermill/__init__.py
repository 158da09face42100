"""Energy analytics for portfolios of public buildings, built on Apache Spark.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations,
``sources`` handles file I/O, ``jobs`` and ``streaming`` publish results, and ``plans``
defines named queries that run directly on a directory of raw tables.
"""

__version__ = "0.1.0"
