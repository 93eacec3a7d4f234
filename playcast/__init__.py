"""Predict the next football play from the game situation, using Apache Spark.

``functions``, ``sources``, ``operators``, ``models`` and ``streaming`` are domain-independent.
``football`` defines the domain constants, and ``plans`` combines both into jobs.
"""

__version__ = "0.1.0"
