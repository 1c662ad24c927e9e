"""Structured Streaming versions of the loads and the attention tables.

Every stream keeps a checkpoint, so a stopped query started again resumes
where it stopped: file sources remember which files they have read, the
state store keeps running aggregates, and every ``foreachBatch`` sink writes
idempotently per micro-batch id, so a batch replayed after a failure
replaces its own earlier output instead of adding to it.
"""
