"""Prepare a text corpus for training language models: score, filter, deduplicate, decontaminate and tokenize it.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise:

- each input row produces one output row, including duplicate rows and null IDs, and empty input yields empty output;
- null text is treated as an empty string, and text is never truncated;
- other columns are never read, and are overwritten if they share a name with an output column.
"""
