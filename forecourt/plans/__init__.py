"""Batch jobs and reports.

Each takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write also take ``output_dir``; without it they do a dry run that writes to a scratch directory.
"""
