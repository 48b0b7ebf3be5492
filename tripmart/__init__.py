"""A taxi-trip data mart on Apache Spark.

Raw CSV files are parsed into a typed trip table, modeled as a star schema and registered in the
catalog. Quality checks, reports, dashboard datasets, incremental loads, streaming jobs and models
build on those tables.
"""

__version__ = "0.1.0"
