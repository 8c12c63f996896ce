"""Text corpus preprocessing for language-model training. Nothing else in Shelfcast depends on this package.

Unless an operator states otherwise, *documents* is a DataFrame with a long ``doc_id`` column and a string
``text`` column, and a *word* is a sequence of characters delimited by ASCII whitespace.
"""
