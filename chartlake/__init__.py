"""Music chart and listening analytics on Apache Spark.

``chartlake.jobs`` contains the entry points. They are built from ``plans`` (domain
transformations), ``streaming`` (continuous jobs), ``operators`` (generic DataFrame operators),
``functions`` (column expressions) and ``sources`` (readers and writers).
"""

__version__ = "0.1.0"
