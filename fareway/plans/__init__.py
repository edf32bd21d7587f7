"""Analyses built from the operators: report questions, summaries, monitoring, models and jobs."""
