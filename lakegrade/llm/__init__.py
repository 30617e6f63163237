"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Null text is treated as empty,
empty input produces an empty result, and extra columns are never read, regardless of their names. An operator that
adds a column overwrites any existing column of the same name. All randomness is hash-based, so a task retried after
executor loss produces the same rows.

Nothing else in the library imports this package.
"""
