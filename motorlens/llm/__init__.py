"""Operators that turn crawled text and vectors into language-model training data."""
