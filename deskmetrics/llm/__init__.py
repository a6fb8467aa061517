"""Operators that prepare text for training language models.

They cover filtering, deduplication, decontamination, mixing, counting, archiving and formatting.
Each module defines a DataFrame operator, followed by a job that applies the operator to a
data folder. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
