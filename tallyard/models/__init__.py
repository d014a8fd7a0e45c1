"""Model training, tuning, persistence and inference. All models select their inputs by column name."""
