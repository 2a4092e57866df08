"""Statistical models of the machines, fitted from aggregates that Spark computes over all readings.

The few functions that run in Python workers are nested inside their callers, so Spark serializes them with the job
and executors don't need this package installed.
"""
