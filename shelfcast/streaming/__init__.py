"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_*`` function takes a streaming DataFrame and a result folder, and returns the running
query. By default, the query processes all available data and stops; with an ``interval``, it keeps
running. Restarting with the same folder resumes from the checkpoint. Spark may then replay the last
micro-batch, so all writes are idempotent.

The streams do not use watermarks because late data must be processed regardless of its age.
"""
