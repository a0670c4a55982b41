"""barsmith: market-quote pipelines on Apache Spark.

The package turns stored market data (one-minute bars, trade prints, quote
messages, constituent web pages and a symbol file) into clean tables, bars,
snapshots and per-symbol indicators.  Every transformation is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code serves batch jobs and Structured Streaming queries.

Sub-packages:

* ``functions``  - column expressions (time parsing, symbols, JSON quotes)
* ``operators``  - DataFrame operators (bars, indicators, as-of joins, ...)
* ``sources``    - table, file-stream, text and HTML readers
* ``sinks``      - table writers with append / atomic replace semantics
* ``plans``      - end-to-end batch jobs, each ``(spark, tables_dir)``
* ``streaming``  - Structured Streaming jobs
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so pandas UDFs and stateful
    stream functions run on executors that do not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
