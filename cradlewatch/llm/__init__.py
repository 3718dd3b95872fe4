"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column; pages have ``page_id``, ``url``
and ``html``. There are two kinds of operator. *Reporting* operators read only these columns and
return the ID with their results. *Filtering* and *rewriting* operators preserve all input columns,
regardless of name. Nothing else in the library imports this package.
"""
