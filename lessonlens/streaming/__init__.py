"""Structured Streaming jobs over the landing feed and the learner change log.

Streams come from ``readStream`` over landing folders; every sink is written
from ``foreachBatch`` into folders keyed by the micro-batch id, so a batch
replayed after a failure overwrites its own output and nothing is counted
twice. Readers only see batches whose progress row was committed last.
"""
