"""Whole batch jobs over a folder of Parquet tables.

Every job takes the SparkSession and the folder holding the tables and
returns a DataFrame; jobs that write tables also take or derive their output
locations.
"""
