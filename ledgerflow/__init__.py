"""ledgerflow: counting and summing over message tables and streams with PySpark.

The library turns raw delivery logs (counter messages, arriving text files, a
sentence feed, function calls, a partitioned log and per-task outcome reports)
into exact counts, sums and running totals. Every job is a DataFrame plan:
stateless steps are plain ``DataFrame -> DataFrame`` functions that work on
tables and streams alike, and streaming jobs use Structured Streaming with
checkpoints so that they resume without loss or double counting.

Packages:

- ``ledgerflow.functions``: column expressions (tokenizers, line splitting,
  parity, prefixes, map helpers).
- ``ledgerflow.sources``: table schemas and readers, folder readers, request
  intake, batch cutting and a user-defined streaming source.
- ``ledgerflow.operators``: deduplication, aggregation, lookups, distributed
  running totals, routing, validation, outcome resolution, sequence checks,
  approximate counting and user-function adapters.
- ``ledgerflow.streaming``: sinks (append, versioned snapshots, idempotent
  batch ledgers) and the long-running jobs built on them.
- ``ledgerflow.plans``: the named jobs, each a function of
  ``(spark, table_dir)`` returning a DataFrame.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# User-function adapters and examples are defined in this package; pickling
# the package's code by value ships it inside each task, so executors need
# only PySpark, not an installed copy of ledgerflow.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
