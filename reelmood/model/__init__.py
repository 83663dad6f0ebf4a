"""Sentiment models: training, scoring, inspection and evaluation."""
