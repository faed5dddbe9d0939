"""Operators that turn a web crawl into training data for a language model.

Each operator reads only the columns listed in its docstring (``doc_id``, ``text``, ``lang``, ``source``;
``vec_id``, ``embedding``; ``page_id``, ``url``, ``html``; ``conv_id``, ``turn``, ``role``) and ignores all
others, regardless of name. Null document text is treated as an empty string. Empty input produces an
empty result with the usual output schema.

``queries`` applies each operator to a directory of tables. Nothing else in the library imports this package.
"""
