"""Operators that prepare text corpora for training language models.

The functions that run in Python workers are pickled with the job, so the
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
