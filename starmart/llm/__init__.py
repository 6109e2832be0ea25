"""Prepare text corpora for language-model training: filtering, deduplication and packing.

A *documents* DataFrame has an integer ``doc_id`` column and a ``text`` column. Nothing else in
Starmart imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow installed but not Starmart.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
