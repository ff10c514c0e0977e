"""Brand performance reports: penetration and the quarterly scorecard."""
