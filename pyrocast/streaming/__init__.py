"""Structured Streaming jobs that keep detection tables current as files land.

Every job declares its source schema, checkpoints its progress, and writes
through ``foreachBatch`` sinks that are idempotent per batch id, so a
restart after a stop neither loses nor repeats input.
"""
