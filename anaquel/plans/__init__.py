"""Batch jobs.

A job is a function of ``(spark, source_dir)`` that returns its report as a DataFrame. Jobs that write
output also take ``target``, the database to write to; by default they write to a new database in
the cluster's shared directory.
"""
