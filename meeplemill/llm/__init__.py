"""Text corpus preparation for language-model training: scoring, filtering, dedup and packing.

Operators take a DataFrame with a ``text`` column and treat null text as empty. Row-level operators
add their output columns, replacing any with the same name. Operators that compare or combine
documents also require ``doc_id`` and read their input through ``corpus.deduplicate_by_doc_id``.
"""
