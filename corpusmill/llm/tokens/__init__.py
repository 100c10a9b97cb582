"""Byte-level BPE encoding, decoding and prefix token counting with a pretrained vocabulary."""
