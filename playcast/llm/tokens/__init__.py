"""Exact token counts for byte-level BPE, computed with finite-state transducers.

``counting`` is the entry point. A tokenizer is compiled into two deterministic transducers:
``pieces`` splits text into pre-tokens (pieces) following the tokenizer's regex, and ``merges``
reads their bytes and emits the number of tokens that each byte finalizes. ``scan`` runs either
transducer on many chunks at once.
"""
