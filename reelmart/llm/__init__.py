"""Preparing text corpora for language-model training.

Each module holds one step: quality scoring, secret scans, URL filters, chat
formatting, packing, benchmark decontamination, personal data, near-duplicate
vectors and documents, and toxicity.  ``jobs`` applies each step to a folder of
tables.
"""
