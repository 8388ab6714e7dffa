"""Jobs: each function reads the landed tables of a data folder and composes
operators into one output.  Every job takes ``(spark, data_dir)``."""
