"""Lightweight statistical models for preparing and prioritising a repricing run."""
