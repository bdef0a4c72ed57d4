"""Text preprocessing for language model training: archiving, filtering, deduplication, mixing, scoring and encoding.

Nothing outside this subpackage depends on it.
"""
