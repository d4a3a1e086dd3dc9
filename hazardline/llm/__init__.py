"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Row-wise operators return a result for every row. All others deduplicate by id: they drop rows with a null id and
  keep the row whose text sorts first for each id.
- Extra columns do not affect the result, regardless of their names. Columns added by an operator overwrite input
  columns of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
