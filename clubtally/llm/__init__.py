"""Preparation of text for language-model training: cleaning, filtering,
scoring, sharding and packing of document tables."""
