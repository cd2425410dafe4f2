"""Churn, risk, revenue, usage and service quality reports built on staged tables and models."""
