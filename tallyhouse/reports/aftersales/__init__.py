"""After-sales reports on complaints about delivered goods."""
