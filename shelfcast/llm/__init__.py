"""Corpus preparation for language-model training.

Each module holds one operator over text, vectors, web archives or
conversations, and the job that applies it to the tables of a folder.  Nothing
outside this subpackage imports it.
"""
