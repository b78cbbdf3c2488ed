"""Operators for preparing language-model training data: filtering, duplicate
detection, scoring, mixing, tokenizing and searching documents and embeddings.

Every operator takes a DataFrame and returns one. ``queries`` holds ready-made
runs over the tables of a corpus folder."""
