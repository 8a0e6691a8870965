"""Operators that prepare text for training language models: filtering, deduplication, formatting and packing.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless an operator documents otherwise:

- A null text is treated as empty, and texts are never truncated.
- Null ids sort last. Rows with the same id but different text are distinct documents.
- Other columns are ignored regardless of name, and an empty corpus produces an empty result.
"""
