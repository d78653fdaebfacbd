"""Operators that prepare text corpora for training language models.

Near-duplicate removal, repeated lines, URL rules, personal data, source mixing,
language identification, document fingerprints, subword sampling and main-text
extraction. Nothing else in the package imports this subpackage.
"""
