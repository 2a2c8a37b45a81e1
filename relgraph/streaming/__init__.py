"""Structured Streaming jobs over growing crawl output.

Sources are folders of Parquet files (new files are new input).  Each job
keeps its progress in a checkpoint folder, so a stopped job restarts where
it left off.  Sinks are written per micro-batch into ``batch_id=<n>``
folders with overwrite, so a batch replayed after a failure replaces its
own earlier attempt instead of adding to it: every row is applied once.
"""
