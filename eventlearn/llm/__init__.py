"""Text corpus preprocessing for language-model training. The rest of the library does not depend on this package.

Unless documented otherwise, operators process texts without truncation, treat null text as empty, return one row per
input row (including duplicates), and return no rows for empty input. Extra columns may have any name; a column with the
same name as an output column is overwritten.
"""
