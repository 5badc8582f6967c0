"""Executor-side reassembly of records from the lines of an exported CSV file."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def join_into_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one file's records, skipping the header and joining lines until quotes are balanced."""
    pending_lines = pa.array([], pa.string())
    headers_to_skip = 1
    for batch in batches:
        lines = pa.concat_arrays([pending_lines, batch.column(0).cast(pa.string())])
        cumulative_quotes = np.cumsum(pc.count_substring(lines, '"'))
        offsets = np.append(0, np.flatnonzero(cumulative_quotes % 2 == 0) + 1)
        records = pc.binary_join(pa.LargeListArray.from_arrays(offsets, lines), "\n")
        pending_lines = lines[offsets[-1] :]
        if len(records):
            yield pa.record_batch({"record": records[headers_to_skip:]})
            headers_to_skip = 0
