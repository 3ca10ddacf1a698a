"""quarry: batch analytics jobs expressed as Spark DataFrame plans.

Subpackages:

* ``quarry.functions`` - Column expressions (text rules, typed JSON, hashing)
* ``quarry.operators`` - generic DataFrame-in, DataFrame-out operators
* ``quarry.sources``   - readers and writers (Parquet, text, JSON, JDBC, catalog)
* ``quarry.plans``     - the named jobs over the project's tables
* ``quarry.streaming`` - Structured Streaming versions of the incremental jobs
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (pandas UDFs, table functions, per-
# partition code) are serialized by value together with this package's code,
# so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
