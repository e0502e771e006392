"""Relational steps: null profiles, series standardisation and packing, pairing, warping kernels and scores, keyed merge."""
