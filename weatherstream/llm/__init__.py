"""Operators that turn raw text into training data for language models.

Invalid UTF-8 bytes are decoded as the replacement character U+FFFD.

The rest of the library doesn't depend on this package.
"""
