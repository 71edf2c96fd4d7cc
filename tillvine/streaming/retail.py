"""Streaming jobs for raw invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillvine.retail.cleaning import (
    SALES_SCHEMA,
    clean_sales,
    sales_with_total_and_date,
)
from tillvine.retail.revenue import rank_top_customers, revenue_by
from tillvine.sources.tables import Commit, KeyedTable, Table
from tillvine.streaming.sinks import Schedule, append_to_folder, upsert_into

_REVENUE_FIELDS = "line_count bigint, total_sum double"


class SalesIngest:
    """Stateless ingestion that cleans incoming invoice lines and appends them to a sales table."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self.spark = spark
        self.table_dir = table_dir

    def start(self, lines: DataFrame, config: Schedule) -> StreamingQuery:
        """Start the streaming query over invoice lines."""
        return append_to_folder(clean_sales(lines), self.table_dir, config)

    def read(self) -> DataFrame:
        """Read the sales from all committed micro-batches."""
        return self.spark.read.schema(SALES_SCHEMA).parquet(self.table_dir)


class TopCustomers:
    """Publish the top ten customers by revenue after every micro-batch.

    Normally only the previous top ten and the customers in the batch need ranking. All customers
    are scanned only when negative totals reduce a top customer's revenue, since any other customer
    could then enter the top ten.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        schema = f"customer_id string, {_REVENUE_FIELDS}"
        self.totals = KeyedTable(spark, f"{table_dir}/totals", schema, ["customer_id"])
        self.leaders = Table(spark, f"{table_dir}/leaders", f"position int, {schema}")

    def start(self, lines: DataFrame, config: Schedule) -> StreamingQuery:
        """Start the streaming query over invoice lines."""
        self.leaders.remember_commits()
        totals = revenue_by(clean_sales(lines), "customer_id")
        return upsert_into(totals, self.totals, config, then=self._publish)

    def read(self) -> DataFrame:
        """Read the most recently published top ten."""
        return self.leaders.read()

    def _publish(self, commit: Commit) -> None:
        if not self.leaders.find(commit.label):
            candidates = self._contenders(self.totals.read_commit(commit))
            self.leaders.replace(rank_top_customers(candidates), commit.label)

    def _contenders(self, updates: DataFrame) -> DataFrame:
        prev_top = self.leaders.read().drop("position")
        old_totals = F.broadcast(
            prev_top.select("customer_id", F.col("total_sum").alias("before"))
        )
        has_decreased = dict(
            updates.join(old_totals, "customer_id")
            .select("customer_id", F.col("total_sum") < F.col("before"))
            .collect()
        )
        if any(has_decreased.values()):
            return self.totals.read()
        return updates.unionByName(
            prev_top.filter(~F.col("customer_id").isin(list(has_decreased)))
        )


class DailyCountryRevenue:
    """Track revenue per day and country. Late data updates its day's total, however old."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        schema = f"sale_date date, country string, {_REVENUE_FIELDS}"
        self.table = KeyedTable(spark, table_dir, schema, ["sale_date", "country"])

    def start(self, lines: DataFrame, config: Schedule) -> StreamingQuery:
        """Start the streaming query over invoice lines."""
        return upsert_into(
            revenue_by(sales_with_total_and_date(lines), *self.table.key),
            self.table,
            config,
        )

    def read(self) -> DataFrame:
        """Read the revenue from all committed micro-batches."""
        return self.table.read()
