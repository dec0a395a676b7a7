"""Text preprocessing for LLM training: filtering, deduplication, redaction and packing.

Operators accept any DataFrame with an integer `doc_id` and a string `text` column. Unless otherwise
documented, they preserve all input rows (including duplicates) and columns, and add one column
named by `output`. An existing column with that name is replaced; no other column names can collide.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's Python functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
