"""clicktrail: clickstream analytics on Spark.

Raw page hits become typed 28-field events with quality flags, user-agent
attributes and rule-based page classes.  Events are stored as Avro or Parquet
files that can be queried as SQL tables, reported on by session, windowed into
active-user and trending-page series (batch and streaming), and forwarded as
JSON lines.  Every job is a DataFrame plan; see README.md for the module map.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Executors need not have this package installed: functions that run in
# Python workers (message decoding, stream state, event handlers) are
# serialized with their code rather than by module reference.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
