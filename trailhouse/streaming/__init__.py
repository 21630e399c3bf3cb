"""Structured Streaming jobs that update tables incrementally as records and files arrive.

Snapshots can arrive weeks late and must still be counted, so no watermark could ever evict state, and a streaming
``dropDuplicates`` would shuffle all duplicates of a row to one task. State is therefore stored in lake tables rather
than in the executors. Each micro-batch is reduced with ordinary batch operators that use partial aggregation, and is
written exactly once, even if it is replayed.
"""
