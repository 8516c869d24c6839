"""Operators that turn a text corpus into training data for language models.

Documents are rows with a long ``doc_id`` and a string ``text``. Operators ignore all other columns, so extra
columns cannot collide with internal ones. Each operator documents how it handles null, empty and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
