"""Operators for preparing language-model training data.

Each module holds one operator with its own interface; :mod:`weblex.llm.jobs`
applies them to the ``documents``, ``pages`` and ``embeddings`` tables.
"""
