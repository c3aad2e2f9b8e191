"""Text corpus preprocessing for language model training; see README.md in this directory.

Nothing else in the library depends on this package.
"""
