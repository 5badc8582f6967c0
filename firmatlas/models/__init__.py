"""Spark models for imputing missing registry values and ranking prospects."""
