"""Generic table operators: deduplication, imputation, quantiles, sampling.

They take column names as parameters and know nothing of hospitals; the
hospital rules in ``carestat.domain`` are passed to them by the plans.
"""
