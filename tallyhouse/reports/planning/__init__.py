"""Target and forecast reports, including comparisons with actual sales."""
