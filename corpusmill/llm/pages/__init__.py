"""Main text extraction from web pages, using a bidirectional LSTM to classify text blocks.

``blocks`` parses a page into leaf blocks, ``markup`` extracts cues from tags and class names,
``features`` vectorizes blocks, ``layouts`` generates synthetic training pages, ``lstm`` implements
the network, and ``extraction`` runs training and inference on Spark.
"""
