"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames (token counts, nearest
neighbours, near duplicates, secrets, packing, sharding, quality, benchmark
leaks, chat formatting, language-model scores) and the job that applies it to
a whole landed table.  The rest of the library does not use this subpackage.
"""
