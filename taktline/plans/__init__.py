"""Skew-resistant query plans for ordered operations and joins, for when one machine holds much of the data."""
