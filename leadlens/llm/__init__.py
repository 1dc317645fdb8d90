"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (or web pages) and,
at its end, the job that applies it to the stored tables.  Words are maximal
runs of anything but ASCII white space, so ``[^\\x20\\x09-\\x0D]+``.
"""
