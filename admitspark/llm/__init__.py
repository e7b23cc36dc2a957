"""Preparing text for training language models: scoring, cleaning, formatting and mixing.

Each module holds one operator with its own general interface; ``jobs``
applies the operators to a folder of tables.
"""
