"""Operators for preparing text and embedding collections as model training data."""
