"""Structured Streaming jobs. None uses a watermark: vendors deliver decades-old bars every day."""
