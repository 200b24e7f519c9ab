"""Operators that turn a raw text corpus into language-model training data.

All operators read the ``doc_id`` and ``text`` columns and handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Texts are never truncated.
- Per-document operators return one row per input row, regardless of id.
- Cross-document operators use the id as a key. They drop rows with a null id and deduplicate by id, keeping the row
  with the lexicographically greatest text.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. When passed through, they are overwritten by output columns of the same name.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its in-flight tasks.
"""
