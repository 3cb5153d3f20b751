"""Readers and writers: input tables, raw files, result tables and the model store."""
