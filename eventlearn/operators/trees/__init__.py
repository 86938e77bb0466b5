"""Regression trees that split at the median of the feature most correlated with the target.

Any number of trees can be processed at once. A node is keyed by its ``tree`` and its ``path``, the
sequence of L and R branches from the root.
"""
