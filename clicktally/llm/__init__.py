"""Operators for preparing language-model training text.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
"""
