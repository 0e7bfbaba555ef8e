"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``);
``queries`` applies them to whole tables. Unless an operator says otherwise:

- a null text is an empty text, and an empty table gives an empty result;
- words are separated by the ASCII white-space characters only;
- columns that an operator does not use pass through it or are left out, as its
  docstring says, and may have any names;
- repeated rows count as separate documents.
"""
