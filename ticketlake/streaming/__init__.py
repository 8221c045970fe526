"""Structured Streaming jobs: landing files and source versions read as file streams.

Every job reads with an explicit schema, processes micro-batches with ``foreachBatch`` and keeps
its state in tables in the shared folder (never in executor memory alone). Each micro-batch
writes outputs keyed by its batch id and reads only the state left by earlier batches, so a batch
that is repeated after a failure overwrites its own output instead of adding to it; together with
the stream checkpoint this gives exactly-once results across restarts.
"""
