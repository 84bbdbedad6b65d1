"""Streaming and incremental maintenance of the batch results.

Streams read new files of an event table with Structured Streaming, drop
repeated events with a checkpointed dedup, and merge each micro-batch into a
versioned result table inside ``foreachBatch``. A micro-batch writes version
``batch_id`` from the latest version before it, so a batch replayed after a
stop rewrites the same version and counts nothing twice.
"""
