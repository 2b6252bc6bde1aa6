"""Whole jobs: read a folder of tables, return (and where noted write) results."""
