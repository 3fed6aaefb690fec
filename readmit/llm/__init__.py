"""Operators that prepare document collections for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of a folder.  ``words`` and ``components`` are
shared helpers.
"""
