"""Structured Streaming forms of the jobs.

Streams read folders of files with explicit schemas, keep their progress and
state in a checkpoint folder, and write each micro-batch idempotently (keyed by
batch id), so a stopped or failed job restarts without losing or repeating
output.
"""
