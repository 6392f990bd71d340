"""Byte-pair encoding and decoding through a compiled tokenization automaton."""
