"""Maintain the customer master table from a stream of customer records."""

from functools import cached_property

from pyspark.sql import DataFrame

from tillbook.operators.cleaning import clean_customers
from tillbook.sources.feeds import CUSTOMERS
from tillbook.sources.stored import UpsertTable
from tillbook.streaming.job import StreamJob


class LatestCustomers(StreamJob):
    """Keeps each customer's valid record with the highest `line_no`, in any arrival order."""

    feeds = (CUSTOMERS,)

    @cached_property
    def customers(self) -> UpsertTable:
        schema = "customer_id string, name string, country string, line_no long"
        return self._keyed_table("customers", schema, "customer_id")

    def transform(self, raw_customers_df: DataFrame) -> DataFrame:
        return clean_customers(raw_customers_df.select(*self.customers.columns))

    def store(self, batch: str, batch_df: DataFrame) -> bool:
        return self.customers.upsert(batch, batch_df)

    def read(self) -> DataFrame:
        return self.customers.read()
