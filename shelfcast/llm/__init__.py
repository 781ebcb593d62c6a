"""Operators that prepare a text corpus for language-model training.

Nothing else in the library imports this package. In addition to the library's usual dependencies, token
counting and packing require ``tokenizers`` on the executors.
"""
