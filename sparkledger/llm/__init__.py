"""Text corpus preparation for language model training. Nothing else in the library depends on it.

Every operator takes a DataFrame and the names of its input columns. Unless documented otherwise,
each row is a document, null text is treated as empty, and empty input produces empty output. Operators
that add columns overwrite any with the same name; other operators read only the specified columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
