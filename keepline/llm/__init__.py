"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
