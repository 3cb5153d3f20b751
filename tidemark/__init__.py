"""Spark jobs for a tabular classification pipeline, from raw data ingestion to model monitoring and retraining.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations, ``sources`` handles
I/O, ``plans`` contains the batch jobs and ``streaming`` contains the streaming jobs.
"""

__version__ = "0.1.0"
