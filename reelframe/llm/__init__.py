"""Operators that prepare a text corpus for training language models.

Each module holds one operator over DataFrames; :mod:`reelframe.llm.queries` applies them to the
tables of a folder.  Shared rules, unless an operator says otherwise:

- An empty table gives an empty result, and a null text counts as an empty one.
- Repeated rows are separate rows, each with its own result.
- Further input columns are kept.  Where one has the name of a result column (letter case
  aside), the result column takes its place.
"""
