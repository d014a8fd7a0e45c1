"""Spark jobs, organized by domain.

Every public function in this package whose first two parameters are ``(spark, source)`` is a job: it loads its
input tables, returns a DataFrame, and can be run by name from the command line.
"""
