"""Batch jobs that load, maintain and publish a warehouse. Each is safe to rerun after an interruption."""
