"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame
with its parameters as arguments, and the job that applies it to a folder
of stored tables.  Nothing else in the package imports these modules.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code of this subpackage with them, so that executors run it without an installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
