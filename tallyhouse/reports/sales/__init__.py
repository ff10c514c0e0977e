"""Sales totals by period, product and campaign."""
