"""Preparing text corpora for language-model training: filters, near-duplicates, secrets, personal
data, fingerprints, tokenization, source mixing and vector search, each as a Spark job."""
