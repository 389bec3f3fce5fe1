"""linkpulse: find the links people share most in a feed of social posts, on Spark."""

__version__ = "0.1.0"
