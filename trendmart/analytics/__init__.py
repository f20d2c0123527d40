"""Analytics for trends, videos, channels, the audience and feed health."""
