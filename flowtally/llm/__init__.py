"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take DataFrames of documents with the columns ``doc_id`` (an integer) and ``text``. Operators that return
their input columns pass any extra columns through, overwriting those with the same name as a column they add.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
