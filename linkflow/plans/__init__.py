"""Named jobs: each reads the stored tables under a folder and returns a result.

Every job takes ``(spark, data_dir)`` plus optional parameters with the
defaults a dashboard uses, reads the tables it needs with their fixed
schemas, and returns a DataFrame without collecting it.  Streaming jobs run
their queries to completion first and return what they stored.
"""
