"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. They read no
other columns unless documented, so extra columns never cause name collisions. Null text is treated as empty,
and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
