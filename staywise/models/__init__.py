"""The five classifier families, with cross-validation, hyperparameter search and persistence."""
