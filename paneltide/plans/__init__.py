"""Named queries: each is a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the tables as ``<name>.parquet``.  Queries
that write (reductions, topics, streams) put their output under the
session's checkpoint folder and return what they wrote or computed.
"""
