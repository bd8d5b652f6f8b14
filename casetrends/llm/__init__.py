"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. The expected input columns are ``doc_id`` and
``text`` for documents; ``page_id``, ``url`` and ``html`` for pages; and ``vec_id`` and
``embedding`` for vectors. IDs are integers and may be null or duplicated.
"""
