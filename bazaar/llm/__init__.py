"""Preparing text corpora for training language models.

Operators over ``documents`` (doc_id, text, lang, source), ``pages`` (page_id,
url), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding).
Each module holds one operator; ``jobs`` applies them to the tables of a folder.
"""
