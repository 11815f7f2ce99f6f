"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators read the ``doc_id`` and ``text``
columns unless documented otherwise, and follow these conventions:

- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- Texts are never truncated.
- Extra columns are ignored regardless of name, and filters pass them through unchanged.
- Rows with null or duplicate ids are processed normally. Each operator documents how it ranks them.
"""
