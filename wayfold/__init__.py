"""GPS trajectory analytics on Apache Spark.

``sources`` reads points, ``operators`` and ``models`` provide DataFrame transformations, ``loads``
and ``streaming`` keep stored tables up to date, and ``plans`` composes them into named jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
