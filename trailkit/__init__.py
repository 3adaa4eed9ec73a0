"""trailkit: GNSS trip segmentation, trajectory lines and traffic-camera georeferencing on Spark.

Every public function takes and returns Spark DataFrames (or Columns) and leaves the
physical plan to Catalyst. Sub-packages:

- ``functions``: column expressions (epoch time, geodesic length, trip ids, homographies).
- ``sources``: typed readers and table sinks.
- ``operators``: DataFrame-to-DataFrame building blocks (segmentation, trips, cameras, reports).
- ``plans``: end-to-end jobs over named input tables, returning the stored results.
- ``streaming``: Structured Streaming versions of the ingest and trip jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's UDFs by value so Python workers need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
