"""Preparation of text, vector and web data for training language models.

One module per operator, each working on whole tables as Spark jobs:
``quality`` (quality classifier), ``simhash`` (near-duplicate groups), ``secrets``
(credential scan), ``mixing`` (source mixture), ``licenses`` (licence scan),
``language`` (language prediction), ``neighbours`` (approximate nearest
neighbours), ``warc`` (web archives), ``topk`` (exact inner-product search),
``pieces`` (subword encoding), ``periods`` (runs of repeated words), ``graphs``
(near-duplicate vectors) and ``prefixes`` (trie of conversations).  ``jobs`` wraps each as ``job(spark, path)``.
"""
