"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* null text is treated as empty, and text of any length is processed without truncation;
* empty input produces an empty result with the usual schema;
* extra columns are ignored regardless of their names, and functions that filter or rewrite
  documents pass them through unchanged.
"""
