"""Operators that prepare text for training language models.

Each module holds one operator with a general interface over DataFrames;
:mod:`starloom.llm.queries` applies them to the stored tables.
"""
