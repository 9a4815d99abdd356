"""Predefined queries: functions that take a SparkSession and a dataset directory and return a DataFrame.

They compose operators and jobs using the feed's default settings. Queries that write tables use a new directory
under `spark.checkpoint.dir` unless `output` is given. Queries named `stream_...` replay stored rows through a
streaming job and return its output. If a result can be expressed in SQL, a `.sql` file named after the query is
stored in the same directory; see `tickloom.plans.catalog`.
"""
