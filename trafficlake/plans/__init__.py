"""Whole jobs: the incremental loader and the reports over a folder of tables."""
