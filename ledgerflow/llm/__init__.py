"""Preparation of text corpora for training language models.

Each module holds one operator that works on any DataFrame with the named
columns; ``jobs`` applies them to the standard tables of a corpus folder.

- ``language``: language identification with words and character n-grams
- ``fingerprints``: compact document fingerprints and their likeness
- ``shards``: balanced shards through fixed virtual slots
- ``mixing``: mixing sources to target weights
- ``urls``: URL rules and a learned URL filter
- ``near_duplicates``: classes of near-duplicate texts
- ``language_model``: a compression-style language model and a unigram baseline
- ``toxicity``: toxicity scores learned from confirmed examples
- ``packing``: tokenizing texts and packing them into full sequences
- ``quality_rules``: text statistics and a learned list of quality rules
- ``clustering``: exact k-means with zone maps along a space-filling curve
- ``source_divergence``: how far sources differ in their words
- ``byte_network``: quality scores by a convolutional network over bytes
"""
