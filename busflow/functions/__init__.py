"""Column-level codecs: UTF-8, JSON envelopes, Python-literal payloads, words, time."""
