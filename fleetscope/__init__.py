"""fleetscope: metric time series cleaning, feature building and anomaly scoring on Spark.

The library turns raw scraped metric samples and collected host/pod tables into
dense, gap-free time series, derives time-series features and scores every row
with an ensemble of unsupervised detectors.  Every step is a DataFrame
transformation, so the same code runs for one timeline or a whole fleet.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    # Python tasks (mapInPandas, applyInPandas) receive this package's
    # functions by value, so executors need no installed copy of the package.
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_pickle_by_value()
