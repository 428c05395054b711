"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame and return its rows with added columns, overwriting any input column of the
same name. Each operator's docstring describes how it handles null, empty and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
