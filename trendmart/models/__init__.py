"""Models trained on the feed data. Training and scoring both run as Spark jobs."""
