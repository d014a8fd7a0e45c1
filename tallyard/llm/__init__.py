"""LLM training data preparation: deduplication, filtering, mixing, tokenisation and archive audits.

Nothing else in the library imports this package, so the procurement jobs do not require its dependencies.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
