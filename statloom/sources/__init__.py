"""Readers: typed tables, inbox listings, manifests, lossless delimited text and grids."""
