"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with the columns ``doc_id`` (an integer) and ``text``. Other
columns pass through unchanged, unless an output column with the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
