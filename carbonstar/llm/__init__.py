"""Prepare text corpora for training language models: filter, deduplicate, scan, encode and pack.

Nothing else in the library depends on this package. Its operators follow these conventions:

- A document is a row with ``doc_id`` and ``text``. Null text is treated as empty. IDs may be null
  or duplicated, and each row is treated as a separate document.
- An operator that adds columns overwrites input columns of the same name and preserves the rest.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
