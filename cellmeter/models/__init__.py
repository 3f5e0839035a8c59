"""Prediction, forecasting, segmentation and anomaly detection models for traffic and readings."""
