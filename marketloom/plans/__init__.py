"""Composed pipelines: technicals, feature blocks, matrices, snapshots, maintained tables."""
