"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
