"""Bloom filter re-exports for the text operators; see :mod:`deskmetrics.operators.bloom`."""

from deskmetrics.operators.bloom import MAX_BLOCKS, possible_hits

__all__ = ["MAX_BLOCKS", "possible_hits"]
