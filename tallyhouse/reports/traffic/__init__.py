"""Visitor, funnel and conversion reports."""
