"""Structured Streaming jobs over landed feed files.

Every job reads a folder where files land (one upload, one fetched page, one
delivery batch...), keeps its progress in a checkpoint folder so it can stop
and restart at any point, and writes each micro-batch into its own
``batch=<id>`` folder.  A replayed micro-batch overwrites its own folder.  Stored ids are
kept in ranges, and a micro-batch compares its rows with the ranges of its own ids alone and
with earlier batches alone, so output is exactly once and old batches don't slow new ones down.
"""
