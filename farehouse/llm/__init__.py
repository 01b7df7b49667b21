"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text``, and follows these conventions:

- Each input row is a document and produces one output row. Null text is treated as empty.
- "Earlier" means a smaller ``doc_id``. Ties are broken by text and null ids sort last, so a
  repeated row counts as a later duplicate of its first occurrence.
- Extra columns pass through unchanged, regardless of name, except that an output column
  overwrites an input column with the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
