"""Operators that turn raw text into training data for language models.

They take documents with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- A null id is treated like any other id. Rows with the same id and text are one document; rows with the same
  id but different text are different documents.
- Reports select only the columns they need, so extra columns cannot cause name collisions. Functions that
  filter or rewrite documents pass all other columns through unchanged, regardless of their names.
- Empty input produces empty output. Texts are loaded in full, so each text must fit in a task's memory.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
