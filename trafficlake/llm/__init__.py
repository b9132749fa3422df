"""Preparation of text for language-model training, on DataFrames.

Each module holds one operator over tables of documents, embeddings or
conversations; ``jobs`` applies them to whole tables in a folder.  Shared by
all operators:

* columns are named by the caller, extra columns are ignored or carried along
  unchanged, and a null text counts as the empty text;
* rows with a null id are processed like any others;
* intermediate tables go to the session's ``spark.checkpoint.dir``.
"""
