"""Structured Streaming jobs. Each takes a streaming DataFrame and returns a ready-to-start writer.

Pages and records can arrive months late and must still be processed, so no job sets a watermark.
The RocksDB state store holds only keys, digests and counts. Text is written to a ``ChangeLog``.
"""
