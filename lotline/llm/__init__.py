"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import lotline

# Pickle lotline code by value so that executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(lotline)
