"""Machine learning models for churn prediction, risk signal weights, usage segmentation and usage forecasting."""
