"""Exact deduplication of whole documents and of lines repeated across documents."""
