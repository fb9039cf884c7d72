"""Apartment listings: incremental loads from a source database into a star schema of viewings."""
