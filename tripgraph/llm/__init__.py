"""Operators for preparing language-model training text at scale.

Each module holds one operator with its own general interface; ``jobs`` runs
them over stored tables.
"""
