"""Reusable DataFrame operators: current results, ranks, longest runs."""
