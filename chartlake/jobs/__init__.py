"""Job entry points. Each is called as ``job(spark, source, ...)`` and returns a DataFrame.

``source`` is the landing directory containing the input datasets. Common keyword arguments:

``lakehouse``
    The table storage location: a directory or a ``Lakehouse``. Jobs read its existing bronze,
    silver and gold tables and write their output there. If omitted, jobs derive their inputs from
    ``source`` and write to a new directory in the cluster's shared scratch space.

``run_date``
    The as-of date for release age calculations and the last day of the "past week" window.
"""
