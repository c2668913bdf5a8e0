"""Structured Streaming jobs over the sensor message stream.

Stateful jobs run as ``foreachBatch`` micro-batches whose every write goes to
a partition named by the batch id, replaced whole when the batch is replayed,
so a restart from the checkpoint or a replayed batch leaves the same result.
Readers of those tables resolve a key to its latest batch.
"""
