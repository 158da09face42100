"""Text corpus preprocessing for language model training.

Operators expect ``doc_id`` (integer) and ``text`` columns, plus ``lang`` or ``source`` where
documented. Other columns are ignored or passed through unchanged, regardless of their names.
Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
