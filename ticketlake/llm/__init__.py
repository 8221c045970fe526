"""Preparing text corpora for language-model training: deduplication, quality and language models,
URL rules, source mixing and tokenizing. Nothing else in the library depends on this package."""
