"""Read-only reports on the plan, its inputs, user activity and runs."""
