"""Reusable DataFrame transformations for the jobs in `plans`, `models` and `streaming`."""
