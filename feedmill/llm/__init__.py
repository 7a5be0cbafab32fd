"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
