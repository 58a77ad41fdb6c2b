"""Forecasting and customer segmentation models trained on sales history."""
