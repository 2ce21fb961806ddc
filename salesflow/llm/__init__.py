"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing, packing and output.

Documents are rows with ``doc_id`` and ``text``. Throughout this package, null text is treated as empty, invalid
UTF-8 bytes are treated as U+FFFD, and texts are processed without truncation.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
