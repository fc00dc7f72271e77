"""Operators that prepare a text corpus for training a language model.

All operators take ``docs``, a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as empty. Text is never truncated, and invalid UTF-8 bytes are decoded as U+FFFD.
- Every input row is a document and gets its own result, including duplicate rows and rows with a null ``doc_id``.
- Other columns pass through, except that an output column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
