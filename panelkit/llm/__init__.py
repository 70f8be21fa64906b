"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame functions with a general
interface; :mod:`panelkit.llm.queries` applies them to the ``documents`` and
``embeddings`` tables.  Nothing outside this subpackage imports it.
"""
