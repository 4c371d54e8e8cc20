"""Corpus operators for training data: deduplication, language and quality
models, fingerprints, tokenization, secret scans, chat formatting, source
mixing and web archives."""
