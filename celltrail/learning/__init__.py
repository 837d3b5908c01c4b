"""Models for scoring, clustering, explaining, matching and forecasting table changes."""
