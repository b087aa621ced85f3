"""claimlens: appeal-outcome analytics for healthcare claims on Spark.

Functions that run inside Spark tasks (Arrow and pandas batch functions) are
shipped with their code, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
