"""roomsense: building-sensor analytics on Apache Spark.

Raw MQTT sensor envelopes, stored weather API responses, scraped weather
pages and hourly history files become hourly device/climate tables, model
training tables, anomaly scores and evaluation reports.  Every job is a
DataFrame -> DataFrame transformation, so the same code runs on a laptop
and on a cluster.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's functions to Python workers by value.

    Pandas UDFs defined here then run on executors where the package is not
    installed; on a cluster with the package installed this changes nothing.
    """
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_pickle_by_value()
