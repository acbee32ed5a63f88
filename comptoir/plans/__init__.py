"""Business jobs: each builds one DataFrame plan from the input tables."""
