"""Text preprocessing for language model training: filtering, deduplication, scoring, search and encoding.

Operators take and return DataFrames. Annotation operators preserve all input rows, including duplicates,
and all input columns; an output column overwrites an input column of the same name. Every operator returns
an empty result for an empty table of documents or conversations.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
