"""Naive reference implementation that computes expected results for the jobs over landed files.

Files are read one at a time and loads are applied sequentially, without using the library under test.
"""
