"""Continuous variants of the load and the marts, on Structured Streaming.

Landed fetch rows arrive as files in landing order. A ``foreachBatch``
handler merges each micro-batch into the stored tables with the same
idempotent merges as the batch load, so a replayed micro-batch (after a stop
or a lost executor) changes nothing, and the checkpoint records progress.
"""
