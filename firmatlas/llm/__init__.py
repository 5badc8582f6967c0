"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Operators take DataFrames with ``doc_id`` and ``text`` columns and follow the same contract:

- Text is never truncated. Null text is treated as empty, and invalid UTF-8 is replaced.
- Non-filtering operators produce output for every input row, even when rows or ids are
  duplicated or null. Empty input produces an empty result.
- Extra columns do not affect the result. Each operator documents whether it preserves or drops
  them. An input column with the same name as an output column is overwritten.

``firmatlas.llm.jobs`` applies each operator to the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
