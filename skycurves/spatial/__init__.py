"""Spatial joins and clustering by angular distance on the sky."""
