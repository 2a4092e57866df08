"""Near-duplicate detection with MinHash signatures in an LSH forest. See :mod:`dedup` for the entry points."""
