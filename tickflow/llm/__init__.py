"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general DataFrame interface and the job
that applies it to the ``documents`` or ``conversations`` table of a folder.
Nothing else in the library depends on this package.
"""
