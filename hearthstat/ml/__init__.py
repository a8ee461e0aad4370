"""Predictive models for certificates, with hyperparameter tuning and model explanation."""
