"""Rating, prediction and clustering models trained on the tables."""
