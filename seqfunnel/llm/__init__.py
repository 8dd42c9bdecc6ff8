"""Operators for preparing text corpora: scoring, filtering, deduplication, mixing,
tokenising and page-text extraction. Nothing outside this package imports it."""
