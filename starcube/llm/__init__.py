"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns are ignored regardless
of name, and functions that filter or edit documents pass them through. Nothing else in starcube depends on this
package.
"""
