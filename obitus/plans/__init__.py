"""Complete jobs over a folder of stored tables.

``obitus.plans.batch`` holds one function per report, each taking a Spark
session and the folder that holds the input tables; ``obitus.plans.loads``
holds the jobs that write tables (ingest, exports, incremental loads).
"""
