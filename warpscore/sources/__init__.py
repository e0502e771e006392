"""Readers and writers: input tables, raw files, taxi line layouts, JSON envelopes, text series, published outputs."""
