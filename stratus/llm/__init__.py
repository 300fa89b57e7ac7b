"""Preparation of text corpora for language-model training.

Near-duplicate removal, fingerprints, licence recognition, token counts,
sharding, subword encoding, language-model scores, quality rules and
classifiers, and sequence packing. Every operator takes and returns DataFrames;
``stratus.llm.jobs`` applies each to the tables of a folder.
"""
