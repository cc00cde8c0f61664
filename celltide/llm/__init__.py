"""Operators that turn a raw text corpus into training data for language models.

Operators read documents (``doc_id``, ``text``, ``lang``, ``source``), and each documents how it
handles nulls, empty texts and duplicate rows. Any other input columns are ignored, regardless of
their names. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
