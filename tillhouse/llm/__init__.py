"""Operators that turn raw pages and documents into training data for language models.

A document table has an integer ``doc_id`` column and a ``text`` column. All operators handle edge cases the same way:

* Each returns the input rows with its result columns added. Other columns pass through, except that a result column
  overwrites an input column of the same name.
* Null text is treated as an empty string, and an empty input produces an empty result.
* IDs need not be unique. Rows with the same ID and text get the same result, rows that share only the ID are distinct
  documents, and null IDs sort last.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code is shipped with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
