"""Prepare a text corpus for training a language model.

    language          language identification              toxicity         toxicity scoring
    exact_duplicates  exact dedup, ignoring whitespace     near_duplicates  fuzzy dedup
    repeats           long duplicate substrings            decontamination  test set leakage
    secret_scan       credential detection                 pieces           tokenization
    sharding          equal-size shards                    training_order   shuffled token files
    periodic_runs     repeating word sequences             resampling       importance resampling
    top_k             nearest-neighbour embedding search

Text operators take a DataFrame with an integer `doc_id` and a string `text`; `sharding` also needs
the columns to shard by. Other columns may have any name: they are either dropped from the result or
overwritten by a result column of the same name. Empty input produces an empty result. A document is
never split across tasks, so a task's memory use scales with its longest document. `queries` applies
each operator to a directory of tables.
"""
