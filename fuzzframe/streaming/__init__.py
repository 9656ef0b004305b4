"""Structured Streaming jobs: incremental CSV ingest and incrementally maintained entity means.

Both use ``foreachBatch`` with idempotent, batch-keyed writes: every output of
micro-batch ``b`` goes to a ``batch_id=b`` folder that a replay of the same
batch overwrites, and the stream's checkpoint records which batches are done.
A stop and restart from the checkpoint therefore neither loses nor repeats rows.
"""
