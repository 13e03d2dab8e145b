"""Tree model training on Spark, hyperparameter search, the model registry and run tracking."""
