"""Structured Streaming jobs: ingesting landed lines, diverting late readings,
keeping daily and monthly aggregates current and answering forecast requests.

Each job reads its input as a file stream, keeps its progress in a checkpoint
folder and writes either through Spark's exactly-once file sink or, for tables
that are updated in place, through ``foreachBatch`` writes keyed by the
micro-batch id, so a batch replayed after a restart overwrites its own output.
"""
