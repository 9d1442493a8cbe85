"""Prepare text for training language models: identify, deduplicate, filter, mix, format and pack it.

Nothing else in the library depends on this package. Unless documented otherwise, its operators take a
DataFrame of *documents* with an integer ``doc_id`` and a ``text`` column, and treat null text as an empty string.
"""
