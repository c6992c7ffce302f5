"""Text preprocessing for LLM training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame with an integer id column and a text column, `doc_id` and `text` by
default. Operators that add columns preserve all input columns and overwrite any with the same name.
Nothing else in the library depends on this package.
"""
