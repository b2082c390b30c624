"""Preparing text corpora for language-model training.

Deduplication, quality and toxicity scoring, benchmark decontamination, HTML
extraction, tokenisation and sharding, each as a function from DataFrame to
DataFrame. ``queries`` applies them to a folder of stored tables. Nothing
outside this subpackage depends on it.
"""
