"""Ready-to-run jobs: each takes a Spark session and the folder holding the warehouse tables.

Jobs that maintain the fact table keep their versions under a fresh folder inside the
session's ``spark.checkpoint.dir``, and return the data they published, read back from there.
"""
