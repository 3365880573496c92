"""Structured Streaming versions of the incremental jobs.

Every job reads its input with ``readStream``, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` into tables whose
files are keyed by the micro-batch id, so a batch that is replayed after a
failure overwrites its own output instead of adding it twice. Each job
function runs the stream until all available input is processed
(``trigger(availableNow=True)``) and returns the resulting table; run it
again with the same checkpoint and output folders to pick up new input.
"""
