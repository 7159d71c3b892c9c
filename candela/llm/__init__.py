"""Training-data operators: cleaning, deduplicating, mixing, encoding and scoring text.

Each module holds one operator with a general interface; ``jobs`` applies them to
the landed tables and returns digests of their results.
"""
