"""Operators for preparing training text: classifiers, near duplicates, sharding, packing and search.

Nothing else in the library imports this subpackage.
"""
