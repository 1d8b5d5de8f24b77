"""Operators that prepare training data for language models. Nothing else in the library depends on them.

Documents are rows with a ``doc_id`` and a ``text``. Every operator processes full texts and documents how it handles
nulls, empty texts, ties, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
