"""Prepare text corpora for training: extract, filter, deduplicate, redact, tokenize and pack.

Documents have the columns ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``;
vectors have ``vec_id`` and ``embedding``. IDs are integers.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
