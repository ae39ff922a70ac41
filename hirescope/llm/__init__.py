"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and packing.

Operators take and return DataFrames. Those that annotate rows preserve every input column, except that an output
column overwrites an input column of the same name. Invalid UTF-8 bytes are decoded as U+FFFD.
Nothing else in the library depends on this package.
"""
