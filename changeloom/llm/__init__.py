"""Prepare text corpora for training language models: extract, filter, deduplicate, mix and pack.

Operators read their input by column name (``doc_id`` and ``text``, ``vec_id`` and ``embedding``,
``page_id`` and ``html``); ids are integers. Other columns never affect a result. An operator that
adds columns to its input replaces any that have the same names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
