"""Splitting a batch of texts into words inside a task, without a loop over rows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, split at ASCII white space, and the number of the text that each is in."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), pc.list_parent_indices(split).filter(real).to_numpy()
