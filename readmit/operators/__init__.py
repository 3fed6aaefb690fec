"""Relational building blocks over DataFrames: stay pairing, DRG means, rates, profiles, cohorts, sampling."""
