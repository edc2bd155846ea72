"""Operators that prepare a text corpus for training language models.

They score, filter, deduplicate, decontaminate, shard and pack a table of documents. ``documents`` describes their
shared edge-case handling, and ``jobs`` runs each on a directory of tables. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
