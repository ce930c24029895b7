"""Analyses implemented as DataFrame transformations.

Unless documented otherwise, strings are compared exactly, null keys form their own group,
duplicate rows are all counted, and each metric ignores rows where its inputs are null.
"""
