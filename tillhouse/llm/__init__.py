"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and storage.

Operators take a DataFrame with a long `doc_id` and a string `text`, and read no other columns unless documented.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only NumPy, PyArrow and, for packing, tokenizers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
