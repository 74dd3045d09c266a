"""Distributed building blocks: source-order positions, dense keys, keep-first, lookups."""
