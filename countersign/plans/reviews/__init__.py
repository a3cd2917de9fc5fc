"""Status, turnaround times and audit controls for sign-off reviews."""
