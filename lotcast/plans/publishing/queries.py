"""Queries that publish individual documents or run scheduled jobs end to end.

A document query publishes its documents under a fixed name in ``out_dir``, overwriting the previous output, and
returns the underlying unrounded values as flat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcast.data import MarketData
from lotcast.jobs.warehouse import WarehouseMarketData, Warehouse
from lotcast.models.samples import staged_feature_tables
from lotcast.models.specs import MODEL_VERSION
from lotcast.monitoring import ledgers
from lotcast.monitoring.price_archive import publish_archive
from lotcast.sources import sinks
from lotcast.sources.files import staged
