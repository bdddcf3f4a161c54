"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface; ``queries`` applies
them to whole tables of a corpus folder.  Functions that run inside tasks are
sent to the executors with the job, so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
