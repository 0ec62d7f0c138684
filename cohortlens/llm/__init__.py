"""Preparation of text corpora for training language models.

Each module holds one operator: near and exact deduplication, sequence
packing, source mixing, chat formatting, secret and personal data search, WARC
archives, toxicity scores and quality rules.
"""
