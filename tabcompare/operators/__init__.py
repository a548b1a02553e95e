"""Operators: profiles, cleaning, feature preparation, splits, classifiers and reports."""
