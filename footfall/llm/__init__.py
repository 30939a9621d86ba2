"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenisation and archiving.

The operators take documents as a DataFrame with the columns `doc_id` and `text`. Nothing else in the library depends
on this package.
"""
