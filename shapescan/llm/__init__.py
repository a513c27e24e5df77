"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Reporting operators return
one row per input row, with only ``doc_id`` and their own output columns. Filtering operators return
the input columns unchanged. Extra input columns therefore never collide with an operator's columns,
regardless of name. A null text is treated as empty, a null ``doc_id`` sorts before all other ids, and
an empty corpus produces an empty result.
"""

from shapescan.plans.arrays import register_module_by_value

register_module_by_value(__name__)
