"""Query plans and pipelines over staging and star tables."""
