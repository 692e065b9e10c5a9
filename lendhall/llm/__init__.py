"""Text corpus preparation for language model training: archive, filter, deduplicate, mix, pack."""
