"""Movie catalogue analytics on Spark.

Jobs are defined in ``reelmill.plans`` and ``reelmill.streaming``, and are built from the reusable
DataFrame transformations in ``reelmill.operators``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
