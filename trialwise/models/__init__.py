"""Spark ML jobs over the registry: stop-risk scoring, hierarchy-root
prediction for unknown condition names, completion forecasts and sponsor
name clustering."""
