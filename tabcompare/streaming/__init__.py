"""Structured Streaming jobs: running profiles, CSV ingestion and scoring.

Every job keeps its progress in a checkpoint folder on shared storage, so a
stopped job resumes where it left off without losing or repeating input.
"""
