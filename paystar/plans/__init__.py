"""Pipelines: cleaning, the star schema, marts and the analyses built on them."""
