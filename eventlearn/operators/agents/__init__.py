"""Tabular Q-learning and model-based planning from the logs of many agents."""
