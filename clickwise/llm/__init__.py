"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames: cleaning (``quality_rules``,
``perplexity``), removing repeats (``line_dedup``, ``near_dedup``, ``similar_texts``, ``repeated_passages``,
``periodic_runs``), composing and laying out a corpus (``mixing``, ``sharding``), tokens (``subwords``,
``token_counts``) and search (``nearest_vectors``, ``ranked_search``). ``jobs`` applies them to a folder of tables.
"""
