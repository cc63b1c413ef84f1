"""Preparing text corpora for language-model training: fingerprints, mixing, token files, packing, filters, near-copies."""
