"""Current states of the catalog and customer register change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.dedup import keep_last


def current_products(products: DataFrame) -> DataFrame:
    """Latest state per SKU (copies share ``changedAt`` and are identical)."""
    return keep_last(products.select("productSKU", "productName", "categoryId", "changedAt"),
                     ["productSKU"], ["changedAt", "productName", "categoryId"])


def current_shoppers(shoppers: DataFrame) -> DataFrame:
    """Latest register state per customer id."""
    return keep_last(shoppers.select("customerId", "userId", "fullName", "email", "isActive", "changedAt"),
                     ["customerId"], ["changedAt", "fullName", "email", "isActive", "userId"])
