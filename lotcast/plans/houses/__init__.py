"""Auction house analytics for each market."""
