"""Churn analysis for the video service, using subscription plans, viewing activity and recorded churn labels."""
