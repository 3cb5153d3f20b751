"""Batch jobs. Each takes a session and an input folder and returns its result as a DataFrame.

Jobs that store something take an ``output_dir``; without one they use a new folder under the shared checkpoint
folder. Each ``*_sql`` module states its neighbour's results in plain DuckDB SQL, which the tests compare with.
"""
