"""Structured Streaming jobs over the line stream.

The stream is a folder where landed line files (``line_id, landed_at,
source_file, value``) arrive.  Every job is a ``writeStream`` with its own
checkpoint; sinks are written per micro-batch with partition overwrite on the
batch id, so a batch retried after a failure replaces its own output.
"""
