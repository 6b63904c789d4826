"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: language identification, line and document de-duplication,
similar vectors, fingerprints, licence and toxicity screens, URL filters, mixing of sources and
packing into training sequences. Nothing outside this package depends on it.
"""
