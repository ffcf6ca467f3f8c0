"""Text corpus preprocessing for language model training.

Operators take DataFrames; ``jobs`` binds them to a directory of tables. Documents have ``doc_id``
and ``text`` columns. Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import chainring

# Pickle task code by value, so executors need the third-party dependencies but not this library.
cloudpickle.register_pickle_by_value(chainring)
