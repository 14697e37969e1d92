"""Structured Streaming jobs: posting request streams and monitoring views over them."""
