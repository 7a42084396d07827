"""Readmission model features, training, evaluation and scoring."""
