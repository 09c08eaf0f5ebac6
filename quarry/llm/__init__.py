"""Operators that prepare text corpora for language-model training.

Scoring (`quality_classifier`, `toxicity`), counting and encoding
(`token_counts`, `token_files`, `packing`), filtering (`quality_rules`,
`url_filter`, `decontamination`), near-duplicate removal (`simhash_dedup`) and
file layout (`hilbert_shards`).  `jobs` applies each operator to the tables of
a data folder.
"""
