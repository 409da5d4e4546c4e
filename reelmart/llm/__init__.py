"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with `doc_id` and `text`, and handles edge cases the same way:

- Null text is treated as an empty string. Text is never truncated.
- Other columns are ignored, regardless of their names. Filters pass them through unchanged.
- Duplicate rows and rows with duplicate or null ids are separate documents, unless noted otherwise.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
