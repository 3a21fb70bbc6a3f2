"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame, read only the columns they specify, and return their own output columns.
Those named ``drop_*`` instead return the retained rows with all input columns. ``queries`` contains
the standard queries over a directory of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
