"""Spark-native analytics for personal-finance ledgers.

Turns landed pages of hosted ledger databases into a typed ledger and computes monthly cash
flow, spending breakdowns, installment projections, budget and investment goals, asset
balances and net worth for many ledgers at once, as DataFrame transformations.
"""
