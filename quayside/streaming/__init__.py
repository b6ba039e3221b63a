"""Structured Streaming jobs.

A job takes a streaming DataFrame and returns a configured ``DataStreamWriter``. Call ``start()`` on
it to run as data arrives, or pass it to :func:`quayside.streaming.batches.drain` to process the
available data and stop. Rebuilding a job with the same checkpoint resumes it.
"""
