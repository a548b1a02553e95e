"""Jobs: each takes a SparkSession and the folder holding the tables, and returns a DataFrame."""
