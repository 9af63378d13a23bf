"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions and small models travel to the executors with the task, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
