"""Preparing text corpora for language-model training.

Each module is one operator over DataFrames: near-duplicate detection, exact
top-k vector search, quality scoring, sharding, benchmark decontamination,
language-model scoring, quoted-reply linking, boilerplate line removal, removal
of repeated passages, and byte-level BPE encoding.  ``queries`` applies them to
whole tables of a folder.

The Python code of these operators runs on the executors, so the package has to
be importable there (``PYTHONPATH`` or ``--py-files``).
"""
