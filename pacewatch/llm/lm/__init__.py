"""A trigram language model for scoring whole documents, stored as Elias-Fano tries.

The model grows with its corpus, so it is split into shards of a few megabytes in a shared
directory. It is never broadcast or fully loaded by one task: n-grams are shuffled to the shard that
stores them. ``training.train_model`` builds a model and ``scoring.score_documents`` applies it.
"""
