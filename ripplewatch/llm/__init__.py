"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. :mod:`ripplewatch.llm.jobs` applies each
operator to its input table, and ``python -m ripplewatch.llm`` runs those jobs.

A documents table has at least ``doc_id`` (integer) and ``text`` columns. Token ids are stored as
binary columns of little-endian unsigned 32-bit integers, so Spark can slice, concatenate and hash
them without unpacking. Read them with ``numpy.frombuffer(ids, "<u4")``.
"""
