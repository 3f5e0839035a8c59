"""Operators that turn a web crawl or text corpus into training data for language models.

Nothing else in the library imports this package. Its code is pickled by value and shipped with
each task, so executors need its dependencies installed, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
