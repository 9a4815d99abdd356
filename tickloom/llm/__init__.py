"""Text corpus preparation for language-model training: cleaning, deduplication, tokenisation and packing.

Operators take documents as a DataFrame with a long `doc_id` and a string `text`. They read no other columns
unless documented, so extra columns may have any name. Null text is treated as an empty string.
"""
