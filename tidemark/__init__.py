"""tidemark: a Spark-native engine for daily market data and trading decisions.

The package turns landed vendor and broker tables into clean silver tables,
technical indicators, screens, rule signals, sized and risk-checked decisions,
reconciled exits, monitoring alerts, reports and data-quality audits.

Every operator is a lazy ``DataFrame -> DataFrame`` function.  Jobs in
``tidemark.plans`` compose them over a folder of parquet tables and take an
explicit ``as_of`` (or ``at``) so that reruns are deterministic.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python tasks (pandas steps)
    run on executors where the package is not installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
