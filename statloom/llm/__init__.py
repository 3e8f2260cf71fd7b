"""Operators that prepare text corpora for training: scans, filters, duplicate search, packing and token files."""
