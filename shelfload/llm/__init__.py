"""Prepare a text corpus for training language models: filter, deduplicate, archive, tokenize and shard it.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Every input row is returned, including duplicates, with the operator's result columns added.
- Other columns pass through unchanged, including nulls. A result column replaces an input column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.
- Texts are processed whole. Task memory scales with the longest text, not with the table size.
"""
