"""Operators that prepare text corpora, chats and embeddings for training language models.

Nothing outside this subpackage imports it, so it can be left out of an installation.
"""
