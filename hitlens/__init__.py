"""hitlens: web and product analytics as Spark DataFrame jobs.

Tracking hits become stored events; stored events answer traffic, channel,
funnel, journey, retention, attribution, revenue, web-vitals, heatmap and
session-recording reports.  Every operator takes and returns DataFrames and
leaves physical planning to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle hitlens functions by value, so Python workers need only PySpark, pandas and Arrow.

    Grouped-map and pandas UDFs defined here then run on executors that do
    not have this package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
