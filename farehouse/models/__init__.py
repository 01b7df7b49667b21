"""Trip and demand models, trained on all eligible trips with Spark ML or plain aggregations."""
