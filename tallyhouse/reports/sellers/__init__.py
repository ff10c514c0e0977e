"""Reseller reports: member counts, recruitment, sharing and the referral network."""
