"""Preparation of text corpora for training language models.

Each module holds one operator on a documents-like DataFrame and the job that applies it to a stored
table: ``mixing``, ``language``, ``near_duplicates``, ``toxicity``, ``quality``, ``lines``,
``passages``, ``packing``, ``urls`` and ``vectors``.  ``corpus_pipeline.py`` chains five of them.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
