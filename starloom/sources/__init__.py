"""Readers for raw feeds and table folders, and the catalog tables of the star."""
