"""tessera: market time-series analyses, sales marts and warehouse reporting on Spark.

Every job is a plain function from DataFrames to a DataFrame, so Catalyst sees the
whole plan; the few stateful jobs (incremental ingest, batch merges, resumable
runs) keep their progress in storage paths passed in by the caller.
"""

__version__ = "0.1.0"
