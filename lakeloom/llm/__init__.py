"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents
with ``doc_id`` and ``text`` columns, plus ``lang`` or ``source`` where documented. Additional
columns may have any name: reports ignore them, and filters pass them through unchanged.
"""
