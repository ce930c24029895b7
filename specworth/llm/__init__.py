"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they return every input row with result columns appended, and handle edge
cases consistently:

- A null text is treated as empty, and a null ``doc_id`` sorts last.
- Rows with the same ``doc_id`` and text count as one document, and each row receives its result.
- Other columns pass through regardless of name, unless a result column of the same name
  overwrites them.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
