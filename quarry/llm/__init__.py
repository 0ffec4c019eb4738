"""Corpus operators for training data: scoring, matching, filtering, mixing and storage of documents."""
