"""Structured Streaming versions of the feed jobs.

Each stream reads a table's landed files with its fixed schema, runs until every
landed file has been processed (``availableNow``), and keeps its progress in a
checkpoint so a stopped run resumes where it left off.
"""
