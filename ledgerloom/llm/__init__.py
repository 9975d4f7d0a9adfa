"""Operators for preparing text corpora for language-model training: text
extraction, quality rules, secret and licence scans, near-duplicate joins,
benchmark decontamination, token attribution, archives and mixing.

Nothing else in the library imports this package."""
