"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``, either of which may be null or duplicated.
Other columns are passed through, but a column added by an operator overwrites any input column
of the same name. Operators may evaluate their input more than once, so it must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
