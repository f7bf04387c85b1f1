"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and tokenization."""
