"""Text corpus preparation for language-model training. See README.md in this directory for an overview.

Operators read documents from the columns ``doc_id`` (integer) and ``text``, and ignore all others.
"""
