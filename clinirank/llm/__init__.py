"""Preparation of text corpora for training language models, each step a Spark job."""
