"""Operators that prepare documents and web pages as training data.

Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need numpy and
# pyarrow but no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
