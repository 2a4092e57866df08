"""Text corpus preparation for language model training: cleaning, scoring, mixing, packing and output.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text``. Each operator documents how it handles
nulls, duplicate rows and extra columns. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
