"""Preparation of text and embedding corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so that a cluster
# needs no installed copy of it. Broadcast values are pickled by reference and
# therefore hold arrays and plain containers only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
