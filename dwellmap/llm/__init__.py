"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents (``doc_id``, ``text``) or web pages (``page_id``, ``url``,
``html``). In addition to their own documented behavior, all operators follow these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- Empty input produces an empty result with the usual schema.
- IDs may be null or duplicated. Each row is a separate document, and duplicate rows get identical
  results unless the operator documents otherwise.
- Extra columns may have any name. Reports drop them, and filters pass them through unchanged.

Nothing else in the library imports this package.
"""
