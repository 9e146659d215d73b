"""Training, tuning, persistence and explainability for the MLlib classifiers used in repair decisions."""
