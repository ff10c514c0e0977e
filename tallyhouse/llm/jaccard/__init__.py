"""Exact Jaccard similarity join of documents on word shingles."""
