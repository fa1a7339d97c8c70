"""metroflux: urban-mobility data preparation, analytics and prediction on Apache Spark.

The library is a set of functions from ``DataFrame`` to ``DataFrame``:

* ``metroflux.functions``  column expressions (time parts, codes, bins, geohash, projection, text)
* ``metroflux.operators``  reusable operators (cleaning, imputation, joins, statistics, series, geo, ML)
* ``metroflux.sources``    readers and writers (Parquet, CSV, archives, warehouse tables)
* ``metroflux.streaming``  incremental file ingest with Structured Streaming
* ``metroflux.plans``      end-to-end jobs and reports over the transit tables

Every job takes a ``SparkSession`` and the folder that holds the input tables.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value when Spark sends them to Python workers.

    Pandas UDFs and grouped maps defined here then run on executors that do not have the package
    installed; nothing has to be copied to the workers beforehand.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
