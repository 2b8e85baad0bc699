"""Corpus preparation for language-model training: labelling, filtering, deduplication and mixing.

The operators take a DataFrame with a `text` column and, where rows reference each other, an
integer `doc_id`. They process full texts, and results are independent of input partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
