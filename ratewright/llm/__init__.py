"""Operators that turn raw text into training data for language models.

Every operator takes DataFrames and returns a DataFrame. Unless documented otherwise, null text is treated as empty,
other columns pass through unchanged, and output columns overwrite input columns of the same name. Empty input
produces an empty result, and text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
