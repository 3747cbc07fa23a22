"""Preparing text corpora for language-model training: tokens, mixes, filters, duplicates, archives."""
