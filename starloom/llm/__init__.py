"""Operators that prepare text, vectors and web pages as training data for language models.

Nothing else in the library imports this subpackage.  :mod:`starloom.llm.jobs` holds one runnable
job per operator.
"""
