"""Operators that prepare text corpora for language model training: near
duplicates, licences, vector search, URL filters, token counts, benchmark
overlap, personal data, sharding, packing and quality.

Every operator takes and returns DataFrames; ``jobs`` applies them to a
folder of Parquet tables.  Nothing else in the library imports this
subpackage."""
