"""Operators that turn a corpus of raw documents into training data for language models.

``documents`` always means a table with an integer ``doc_id`` and a string ``text``. Either may be
null or duplicated, and additional columns may have any name. ``shelfgap.llm.queries`` applies each
operator to the standard tables.
"""
