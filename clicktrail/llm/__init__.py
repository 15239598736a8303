"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``queries``
applies the operators to the tables of a data folder.  Nothing else in the
library depends on this subpackage.
"""
