"""Jobs of the daily warehouse load and its monitoring. Each public job takes a Spark
session and the folder holding the input tables, and returns a DataFrame."""
