"""Structured Streaming jobs.

Each job reads landed files as a stream and keeps a stored table up to date
through ``foreachBatch`` with idempotent merges, so a replayed batch changes
nothing and a restart from the checkpoint continues where it stopped. Run
with ``trigger(availableNow=True)`` they process what has landed and stop.
"""
