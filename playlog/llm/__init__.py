"""Text preprocessing for language model training: filtering, deduplication, scanning, sharding and packing.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text``. Unless its docstring says otherwise:

- null text is treated as an empty string, and long text is never truncated;
- each input row produces one output row, even if ``doc_id`` is null or duplicated;
- empty input produces an empty result with the usual schema;
- other columns are ignored regardless of name, and functions that return documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
