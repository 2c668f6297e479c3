"""Preparing text corpora for language-model training.

Operators over a table of documents: language identification, fingerprints, token
files, quality rules, near-duplicate groups, a quality classifier, sharding, language
model scores, source mixing and sequence packing. `jobs` applies each of them to a
folder of tables. Nothing outside this package imports it.

All operators read only the columns they are told to use, so other columns may have
any name. Python functions run inside tasks on Arrow batches; shuffles, joins and
aggregations are Spark's.
"""
