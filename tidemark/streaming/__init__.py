"""Structured Streaming jobs over delivery, request, prediction and outcome feeds.

The feeds contain duplicates and arbitrarily late records, so an event-time watermark would drop rows. Instead, the
jobs track seen ids in Spark's RocksDB state store, which is disk-backed and distributed across the cluster. Each
micro-batch looks up only its own ids, so its cost does not grow with the age of the stream.
"""
