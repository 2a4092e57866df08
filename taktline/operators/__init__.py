"""Metrics implemented as DataFrame transformations.

Each reading counts as one minute, readings are not deduplicated, and strings are compared exactly. Operators
don't sort their output; sorting is left to the sinks.
"""
