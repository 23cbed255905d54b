"""Training-data operators: scoring, cleaning, deduplicating, mixing and encoding text corpora.

Every operator takes and returns DataFrames; ``jobs`` applies them to whole
tables.  Operators that read texts use only the columns named in their
signature, so further columns of the input never clash with their output.
"""
