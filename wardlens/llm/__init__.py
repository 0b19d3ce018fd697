"""Operators that prepare a text corpus for training a language model.

The package is pickled by value, so executors need NumPy, PyArrow, xxhash and tokenizers but not the package itself.
Models are bounded in size and serialized in the closures that use them, which Spark broadcasts.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
