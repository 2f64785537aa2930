"""Whole jobs: payment schedules, randomisation and the study output store."""
