"""Operators that prepare text corpora for training language models.

Nothing outside this subpackage imports it.  Corpora are read as Parquet
tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` and
``embeddings`` from one folder.
"""
