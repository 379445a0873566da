"""The goal-tracking warehouse: staging, cleaning, audits, normalization, checks and analyses."""
