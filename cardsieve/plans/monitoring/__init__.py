"""Fraud detection performance monitoring for the deployed model."""
