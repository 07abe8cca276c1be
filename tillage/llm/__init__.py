"""Operators for preparing language-model training data, and the named jobs
that apply them to the document and embedding tables."""
