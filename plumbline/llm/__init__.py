"""Operators that turn crawled text into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column (or ``page_id``, ``url``
and ``html`` for web pages). Extra columns, regardless of name, are ignored by reports and passed
through by filters. Empty input produces empty output. `plumbline.llm.jobs` applies each operator
to the tables in a data directory.
"""
