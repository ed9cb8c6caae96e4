"""End-to-end batch jobs. Each takes its inputs and an `Output`, and commits its results as a single version."""
