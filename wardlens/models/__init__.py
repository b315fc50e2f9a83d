"""Models for prediction, forecasting, segmentation and hub placement."""
