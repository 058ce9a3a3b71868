"""Text corpus preparation for language models: search, deduplication, filtering, mixing and tokenisation.

Nothing else in the library depends on this package.
"""
