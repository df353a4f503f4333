"""demandscore: score competing demand forecasts against actuals on Spark.

The package conforms a marketing plan, statistical model output, actuals loads and a
product catalog into one monthly fact, scores both forecasts by accuracy ratio and WAPE,
trends the scores over rolling windows, gates runs on data-quality checks and reconciles
sources and master data.  Every step is a lazy DataFrame transformation; only the jobs in
``demandscore.plans`` and ``demandscore.streaming`` trigger actions or write tables.
"""

from demandscore.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
