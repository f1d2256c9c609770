"""Models trained on the logs with Spark. Every model can be saved."""
