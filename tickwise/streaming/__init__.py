"""Structured Streaming jobs.

Each stream is a checkpointed ``foreachBatch`` query whose per-batch work is
ordinary DataFrame code shared with the batch jobs. State that must survive
between micro-batches (open candles, the clock that closes them, the merged
candle table, bounded history) is kept as numbered versions keyed by the
micro-batch id -- per UTC day where the state grows with history: batch N
reads the newest committed version below N of what it needs and writes
version N of what it changed, and its outputs are written under batch N with dynamic
partition overwrite. A batch replayed after a failure therefore rebuilds the
same state and replaces its own outputs -- no loss, no duplicates.
"""
