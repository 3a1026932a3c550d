"""caremart: PySpark jobs that turn behavioural-health record extracts into
checked reporting tables.  See ``caremart.jobs`` for the runnable jobs."""
