"""Readers for catalog lines, name lists, JSON dumps and staged catalogs."""
