"""Predictive models for planning. Each model trains on rows before a cut-off date and scores the rows after it."""
