"""Random forests that predict the most profitable bucket: fitting, tuning and scoring."""
