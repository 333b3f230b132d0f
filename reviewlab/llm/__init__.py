"""Operators that turn a raw crawl into training data for language models.

Each module holds one operator; :mod:`reviewlab.llm.queries` applies them to a folder of
tables. Nothing outside this subpackage imports it.
"""
