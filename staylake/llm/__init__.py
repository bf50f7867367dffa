"""Text preprocessing for language-model training: cleaning, deduplication, privacy and tokenisation.

Unless documented otherwise, each operator takes a DataFrame with a ``text`` column and returns every
row with result columns added. Result columns overwrite input columns of the same name, null text is
treated as an empty string, duplicate rows get identical results, and empty input gives empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task; executors need only NumPy, PyArrow and sentencepiece.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
