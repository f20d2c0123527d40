"""A daily warehouse of video, news and audience data, built with PySpark."""
