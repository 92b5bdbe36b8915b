"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions:

* A document has an integer ``doc_id`` and a ``text``. Any column may be null and rows may be duplicated.
* An operator that adds columns preserves the input columns, overwriting any with the same name as an output.
* Words are delimited by ASCII whitespace (space, and tab through carriage return).
"""
