"""Preparing text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames.  Work on text runs in
Arrow batches inside tasks; Spark partitions, shuffles and joins the results.

near_dedup      near duplicates by 64-bit fingerprints and a byte-position index
masked_lm       pseudo-likelihood of texts under a bidirectional window network
language        language of a text, from character n-grams
toxicity        toxicity of a text, from hashed word n-grams and skip-grams
top_k           exact nearest vectors by integer inner product
archive         seekable compressed web archives with a record index
decontaminate   passages that copy or paraphrase benchmark items
personal_data   personal data spans, with weakly supervised additions
mixing          choosing documents to meet target weights of a source tree
sharding        shards along a Hilbert curve over document metadata
set_join        near duplicates by similarity of whole shingle sets
ranked_search   the best-matching documents of every query text, exactly
source_audit    how far the sources of a language differ, and by which words
queries         the jobs above over a folder of tables
"""

import sys

from pyspark import cloudpickle

# Executors get these functions by value and need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
