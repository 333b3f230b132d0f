"""reviewlab: label, normalise, mine and classify restaurant reviews on Apache Spark.

The package is organised by role:

* ``sources``   - declared schemas, table readers, the stage-table store and upserts.
* ``functions`` - Column -> Column text functions (cleaning, flags, tokens, lexicon lookups).
* ``operators`` - DataFrame -> DataFrame operators (annotation bookkeeping, spelling,
  phrase mining, corpus statistics, features, models and evaluation).
* ``plans``     - jobs that compose operators over a folder of tables and write stage tables.
* ``streaming`` - Structured Streaming jobs that keep stage tables current.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship the package's functions to Python workers by value, so executors run the Arrow
    # UDFs and partition functions without an installed copy of the package.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except ImportError:
    pass
