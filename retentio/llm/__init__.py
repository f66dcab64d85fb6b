"""Preparation of text corpora for language-model training: filters,
de-duplication at document, passage and line level, fingerprints, tokenising
and sequence packing, each as a Spark job over a table of documents."""
