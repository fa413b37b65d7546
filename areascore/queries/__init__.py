"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

They run the operators and jobs with the default rules. Queries that write output use a new scratch directory;
call the jobs in ``areascore.plans`` and ``areascore.streaming`` directly to persist results.
"""
