"""Structured Streaming jobs over files landing in a folder.

Each job reads new files as they appear (file source, declared schema),
keeps its progress in a checkpoint folder and writes idempotently, so a
stopped job restarts where it left off without losing or repeating rows.
``run_available`` processes everything landed so far and stops, which is
how a scheduled job (or a test) drives a stream.
"""
