"""aerotide: weather and air-quality feeds as Spark jobs.

The package lands API responses, flattens them into one long-format metric
record, carries the records through a keyed topic log, loads them into a
month-partitioned serving table and a city/domain-partitioned lake table,
and answers dashboard and analysis queries over those tables.

Every public job takes and returns DataFrames; only ``sources`` and ``sinks``
touch storage.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (pandas UDFs, mapInPandas) are pickled
# with their code, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
