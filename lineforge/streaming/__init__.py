"""Structured Streaming jobs: the billing load as files land, and running word counts.

Both run their per-batch work through ``foreachBatch`` into commit-logged folders
(:mod:`lineforge.sources.committed`) keyed by the batch id, so a batch that is replayed after
a restart is counted once, and Spark's checkpoint records which input has been consumed.
"""
