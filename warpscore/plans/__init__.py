"""The jobs, one function per job, each taking a SparkSession and the folder holding the input tables."""
