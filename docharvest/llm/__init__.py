"""Preparation of training text: duplicates, language, token counts, quality, secrets, toxicity and more.

Each module holds one operator with a general DataFrame interface and one ready-to-run job of
``(spark, folder)`` that applies it to the whole ``documents`` or ``pages`` table. Nothing else in
the library imports this subpackage.

Rules that hold for every operator here, unless its docstring says otherwise:

* Only the id and text columns are read; other columns, whatever their names, are ignored.
* A null text counts as an empty one. An empty table gives an empty result.
* Repeated rows are answered row by row, each like the others.
* Whole texts are read; nothing is truncated or sampled.
"""
