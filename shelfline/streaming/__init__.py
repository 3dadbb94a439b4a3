"""Structured Streaming jobs over landed daily records.

Each job reads the landed table as a file stream and processes micro-batches
with ``foreachBatch``. A batch writes only into its own ``batch_id=N`` folder
with overwrite, so a batch replayed after a failure or restart replaces its
earlier partial output, and the checkpoint records which batches are done:
together that gives exactly-once results without a transactional sink.
"""
