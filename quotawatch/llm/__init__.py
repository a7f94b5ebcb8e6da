"""Prepare text for training language models.

* Filtering: ``url_filter``, ``language_id``.
* Deduplication: ``exact_dedup``, ``jaccard_join``, ``substring_dedup``, ``suffix_dedup``.
* Training data formatting: ``reply_trees``, ``chat_template``, ``piece_codec``, ``packing``.
* Search: ``mtree``.
* ``jobs`` applies these to the tables in a data directory.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
