"""Run the streaming jobs over a directory's table files until they catch up, writing to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.readers import ParquetFolder
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.orders import (
    DailyRevenue,
    OrderCompleteness,
    OrderStatusHistory,
)
