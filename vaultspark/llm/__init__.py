"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator and a thin report over a table folder:
sharding, tokenising, pseudonyms, source mixing, chat formatting, duplicate
search over embeddings, texts and passages, secret scans and quality rules.
"""
