"""Operators that prepare text corpora for training: tokenising, deduplication, filtering, packing and sharding."""
