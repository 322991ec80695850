"""Operators that prepare text corpora for language-model training, as Spark jobs.

Each module holds one operator with its general interface, and the job that applies it to
the `documents` or `pages` table of a folder. Nothing else in the library imports this package.
"""
