"""Structured Streaming jobs. They use no watermark because exports arriving months late must still be processed."""
