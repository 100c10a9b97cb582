"""Text features, classifiers and active learning."""
