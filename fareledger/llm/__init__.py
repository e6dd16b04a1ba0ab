"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and return every input
row with result columns added. They all handle edge cases the same way:

- Null text is treated as empty. Texts are never truncated.
- Other columns pass through, including nulls. A column named like a result column is overwritten.
- Empty input produces an empty result with the usual schema.
- Among duplicates, the smaller ``doc_id`` comes first and null ids sort last. Different texts that
  share an id are separate documents, ordered by text hash.
- Rows with the same id and text are one document, and each receives that document's result.
"""
