"""Models trained on the graph and the profiles. Training and scoring both run on Spark."""
