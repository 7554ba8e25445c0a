"""Reusable DataFrame operators that stay exact and parallel when keys are skewed."""
