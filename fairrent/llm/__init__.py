"""Corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Operators read the columns ``doc_id``, ``text``, ``lang`` and ``source`` as needed. Other columns
are ignored regardless of name. If a passthrough column has the same name as an output column, the
output replaces it. A *word* is a run of characters other than the space and the control characters
from tab to carriage return.

Nothing else in the library imports this package.
"""
