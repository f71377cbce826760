"""Prepare a text corpus for language-model training: profiling, filtering, deduplication, mixing and formatting.

A documents table has an integer ``doc_id`` and a ``text``. All operators handle edge cases the same way:

- Null text is treated as empty, and text is never truncated.
- A null id is a valid id. Rows that share an id are distinguished by their text.
- Columns that an operator does not reference are never read, so their names cannot collide with its own.
  Operators that return documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles ties and duplicate rows.
"""
