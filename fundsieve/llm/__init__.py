"""Turn raw pages and documents into training data for language models.

Per-text operators are column functions; operators that compare rows take and return DataFrames.
All operators treat null text as empty, replace invalid UTF-8 with U+FFFD, and return an empty
result for an empty table. Extra input columns never affect an operator: an input column with the
same name as an output column is overwritten.
"""
