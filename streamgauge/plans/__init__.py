"""Preconfigured jobs and reports that run against a directory of stored topics and tables.

Each plan takes a SparkSession and the dataset directory, and returns a DataFrame. Streaming plans whose
result depends on timing or order read the stored topic as a single batch; the others use bounded
micro-batches. Output is written to a new scratch directory and read back from there. To persist it,
call the job in `streamgauge.streaming` or `streamgauge.batch` with your own paths.
"""
