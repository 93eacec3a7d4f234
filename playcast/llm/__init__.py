"""Prepare text corpora for training language models.

``jobs`` runs each operator on a directory of tables. The operators themselves take DataFrames and
column names, and share these conventions:

- Row-level operators add a single struct column, named by ``output``. An existing column with that
  name is overwritten, and all other columns are preserved regardless of their names.
- Filters preserve the input schema.
- Duplicate rows produce duplicate results, and empty input produces empty output.
- Texts are never truncated. Null is treated as empty unless stated otherwise.
"""
