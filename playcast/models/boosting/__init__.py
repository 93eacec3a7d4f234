"""Multiclass gradient-boosted trees. MLlib's classifier only supports binary labels.

``estimator`` is the entry point. ``binning`` and ``blocks`` convert the training rows into cached
arrays, ``passes`` defines the Spark jobs over them, ``growth`` selects splits from the aggregated
statistics, and ``ensemble`` is the fitted model.
"""
