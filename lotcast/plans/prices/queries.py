"""Queries for price distributions over time and price correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from lotcast.data import ALL_FEEDS, STUDY_FEEDS, MarketData
from lotcast.keys import BAR_KEY
from lotcast.sources.schemas import AUCTION_MEASURES
