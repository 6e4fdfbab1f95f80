"""Operators that turn a web corpus into training data for language models.

They filter (``language``, ``quality``, ``toxicity``, ``ngram_model``), deduplicate (``simhash``),
search (``permutation_index``, ``mtree``), archive (``warc``), tokenise (``piece_sampling``,
``token_pieces``) and pack (``packing``). ``queries`` applies each to a folder of tables. Nothing
else in the library depends on this package.
"""
