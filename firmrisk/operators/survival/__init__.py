"""Survival analysis of right-censored records: a duration, a 0/1 event and numeric covariates."""
