"""Prepare text for training language models: label, filter, deduplicate, tokenise and pack it.

Operators take DataFrames. Unless documented otherwise, they read only `doc_id` (an integer) and
`text`, so other columns may have any name. Operators that filter rows preserve all input columns.
"""
