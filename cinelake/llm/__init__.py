"""Operators that prepare web documents as training text for language models."""
