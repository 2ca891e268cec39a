"""Experiment tracking: training run history, run reports and the model registry."""
