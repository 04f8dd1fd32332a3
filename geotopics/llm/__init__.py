"""Operators that turn raw documents into a training corpus for language models.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
