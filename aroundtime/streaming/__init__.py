"""Structured Streaming versions of the jobs that must keep up with arrivals.

Rows land as Parquet files in a landing folder, in arrival order. Each job
reads the folder as a stream, keeps its progress and state in a checkpoint
folder (so a stopped job resumes exactly where it was) and writes either an
append-only table or a *changelog*: every micro-batch writes the rows it
changed into its own ``batch_id=N`` partition, replacing that partition if
the batch is replayed after a failure. The current table is the latest
version of each key across the changelog (``changelog.read_current``).
"""
