"""Buyer acquisition, retention and repurchase reports."""
