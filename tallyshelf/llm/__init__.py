"""Text corpus preparation for language model training: cleaning, deduplication, tokenization and packing.

The rest of the library does not depend on this package. See ``README.md`` in this directory for a guide.
"""
