"""Operators that prepare a text corpus for language model training. Nothing else in the library imports them.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, null
text is treated as empty, each input row produces one output row (even if its id is null or duplicated), other columns
pass through, and an input column whose name collides with an output column is renamed to ``input_<name>``.
"""
