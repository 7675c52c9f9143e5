"""wayledger: bus-booking and last-mile delivery analytics on Spark.

The package is organised by role:

* ``sources``   -- raw table readers with declared schemas, log readers.
* ``functions`` -- column expressions (parsing rules, flags) and small numeric helpers.
* ``operators`` -- reusable DataFrame operators (first-by-order dedupe, global
  positions, rolling last-N windows, rank-index percentiles, rule checks).
* ``plans``     -- the jobs and queries themselves, one function per query taking
  ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` -- Structured Streaming jobs (routing, rollback watch, dashboard).
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's own functions (pandas UDF bodies, stateful stream
# functions) to Python workers by value, so executors need no install step.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
