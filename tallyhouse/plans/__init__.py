"""Load plans: jobs that check preconditions, stage a result and update a reporting table."""
