"""Preparation of training data for language models.

Each module holds one operator on tables of documents, pages, conversations
or vectors; :mod:`trendlake.llm.queries` applies them to whole tables of a
folder.  Nothing outside this package imports it.
"""
