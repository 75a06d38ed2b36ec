"""Text corpus preparation for LLM training: filtering, deduplication, masking, tokenization, packing and sharding.

The operators take and return DataFrames, and `jobs` applies each to a stored corpus. Nothing else in the library
depends on this package.
"""
