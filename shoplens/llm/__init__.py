"""Preparation of text corpora for language-model training, on Spark.

Each module is one operator over a table of documents (or of vectors):
sharding, tokenisation, toxicity and quality scoring, rule ledgers, licence
scans, near-duplicate detection, packing and exact vector search.
``shoplens.llm.queries`` binds them to a folder of tables. Nothing outside this
package imports it.
"""
