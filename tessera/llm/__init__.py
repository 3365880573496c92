"""Operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to a DataFrame
with its own general interface. Module :mod:`tessera.llm.jobs` applies them
to a folder of tables. Nothing else in the package imports this subpackage.

Wherever an operator speaks of words, it means maximal runs of characters
other than the space and the control characters 9 to 13.
"""
