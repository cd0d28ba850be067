"""Operators that turn a document lake into training data for language models."""
