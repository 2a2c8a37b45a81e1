"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages,
conversations or vectors: curve sharding, token attribution, repeated-passage
removal, web archives, benchmark decontamination, near-duplicate search,
edit-sensitive fingerprints, token files, source mixing, language labelling,
conversation repair, chat formatting and hard-negative mining.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
