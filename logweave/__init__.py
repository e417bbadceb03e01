"""logweave: log and event-stream analytics on Spark DataFrames.

Every job is a Spark plan over raw log tables: game server lines, web access
logs, cell-station visits, item and click message topics, collector envelopes,
search-index tracking documents, store orders and people records.  Batch jobs
live in :mod:`logweave.plans`, restartable streaming jobs in
:mod:`logweave.streaming`, column-level parsing in :mod:`logweave.functions`,
reusable relational building blocks in :mod:`logweave.operators`, and readers
and writers in :mod:`logweave.sources` and :mod:`logweave.sinks`.
"""

__version__ = "0.1.0"
