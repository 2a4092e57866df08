"""Production-line analytics on Spark: OEE, downtime, cycle time, process control and alerts."""

__version__ = "0.1.0"
