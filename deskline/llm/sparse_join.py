"""Join documents with results for a subset of them, without shuffling the text of unmatched documents."""

from deskline.operators.sparse_join import sparse_join

__all__ = ["sparse_join"]
