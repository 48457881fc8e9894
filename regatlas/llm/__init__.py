"""Operators for building text corpora: scanning, filtering, deduplication, mixing, tokenising, packing.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of Parquet tables.  Nothing else in the library
imports this subpackage.
"""
