"""End-to-end jobs; each public job takes (spark, data_dir) and returns a DataFrame."""
