"""Text and embedding preparation for model training: filtering, deduplication, search, mixing and tokenization.

Operators that add columns pass the other columns through. Names that start with an underscore are
reserved for temporary columns, so an input column that collides with one is dropped.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
