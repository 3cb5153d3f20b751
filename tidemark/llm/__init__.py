"""Text preprocessing operators for language model training.

A *documents* table has an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- It returns one row per input row, so empty input produces empty output.
- Other columns pass through. An output column overwrites any input column with the same name.
- Rows with the same ``doc_id`` and ``text`` are duplicates of one document and get the same result. Rows that share
  only ``doc_id`` are distinct documents.
- Documents are ordered by ``doc_id`` (nulls last), then by a hash of their text.
- Words, lines and sets are compared by 64-bit hashes.
"""

import sys

from pyspark import cloudpickle

from tidemark import errors

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
