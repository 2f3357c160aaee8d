"""Nest outcomes: field sheets to observations, milestones, stage spans, weights and outcome labels."""
