"""Prepare ingested text for LLM training: deduplication, filtering, mixing and formatting.

Documents are rows with ``doc_id`` and ``text``. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
