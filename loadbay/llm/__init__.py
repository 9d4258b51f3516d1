"""Text corpus preparation for language-model training: filtering, deduplication, mixing and encoding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

- null text is treated as empty, and text is never truncated;
- ``doc_id`` may be null or duplicated; a null id is never the minimum or maximum of a group;
- a report has one row per input row, including duplicates, and empty input produces an empty report;
- a report ignores all other input columns. An operator that adds columns to its input preserves the
  existing ones, overwriting any with the same name as an added column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
