"""Corpus preparation for language-model training: scoring, scanning, deduplication, mixing and encoding.

Each operator is a DataFrame function in its own module. :mod:`lapsewise.llm.queries` applies them
to a data directory. The rest of the library does not depend on this package.
"""
