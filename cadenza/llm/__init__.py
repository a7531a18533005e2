"""Operators that turn raw text and vectors into training data: detection, deduplication, scoring, mixing and encoding."""
