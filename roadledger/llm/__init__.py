"""Operators that turn raw documents into training data for language models.

They work on DataFrames with an integer ``doc_id`` and a string ``text``. An operator that adds
columns overwrites input columns of the same name and passes all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
