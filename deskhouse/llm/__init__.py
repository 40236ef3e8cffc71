"""Operators that turn crawled text, conversations and vectors into training data."""
