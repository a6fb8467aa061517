"""Satisfaction survey analysis: sampling, response rates and results."""
