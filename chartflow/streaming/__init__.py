"""Structured Streaming jobs over landed documents.

Sources are folders of landing files (Parquet rows with the landing
columns) read with ``readStream``. Every job checkpoints its progress, so a
restart resumes after the last committed micro-batch, and every
``foreachBatch`` write goes to a folder named by the batch id in overwrite
mode, so a replayed micro-batch rewrites its own output and changes nothing.
"""
