"""Column expressions composed of Spark built-in functions. They work on any DataFrame and never trigger a job."""
