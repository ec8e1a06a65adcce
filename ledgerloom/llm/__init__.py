"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Either may be null and rows may be
duplicated; each operator's docstring describes how it handles nulls and duplicates.
"""
