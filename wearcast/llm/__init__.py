"""Text corpus preprocessing for language-model training. The rest of wearcast does not depend on this package.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- A *word* is a sequence of characters delimited by ASCII whitespace. Null text is treated as an empty string.
- Texts are never split. A task holds a few megabytes of text in memory at a time, or a single text if that is larger.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.

IDs are expected to be unique and non-null. Each operator documents how it handles duplicate or null IDs.
"""
