"""Structured Streaming versions of the refresh loops.

Each stream reads a feed with an explicit schema, keeps progress in a
checkpoint and does its work in ``foreachBatch``. Every write a batch makes
is keyed by the batch id and replaces only that batch's partition, so a
batch replayed after a failure rewrites, never duplicates, its output.
"""
