"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to whole tables.  The rest of the library does not import this
package.

Unless an operator says otherwise, a null text counts as an empty one, texts
are read whole however long they are, rows that repeat others are each treated
like any row, and an empty table gives an empty result.
"""
