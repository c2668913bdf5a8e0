"""Jobs: each function takes a SparkSession and the folder of stored tables and
returns the job's result DataFrame.  Jobs that also persist results have a
``write_*`` companion that takes an output folder."""
