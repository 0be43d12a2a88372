"""Structured Streaming jobs over the flight booking change feed.

Every job keeps its progress in a checkpoint under the shared storage folder and
writes each micro-batch's output into a folder named by the batch id, overwriting
it on a retry, so a restart after a stop neither loses nor repeats a batch.
"""
