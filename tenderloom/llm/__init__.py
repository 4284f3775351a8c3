"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with `doc_id` and `text`, and handles edge cases the same way:

* Null text is treated as empty, and text is never truncated.
* Empty input produces an empty result with the usual schema.
* Every input row is processed, including duplicates and rows with a null `doc_id`. Where order
  matters, rows are ordered by `doc_id`, with nulls last.
* Other columns pass through regardless of name, unless an output column of the same name overwrites them.
"""
