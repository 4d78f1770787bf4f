"""Who takes over a salesperson's customers?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bevmart.operators.keys import UNKNOWN_KEY


def seller_handover(sales: DataFrame, days: int = 364) -> DataFrame:
    """Sales and customers that moved to other salespeople after a salesperson's last sale.

    A customer is regular for a salesperson if it ordered from them in the
    ``days`` before their last sale, and from nobody else more often. What it buys
    later has moved to whoever sells it. Undated lines and those of unknown
    customers or salespeople don't count. One row for each salesperson and
    successor: ``last_sale, regular_customers, moved_customers, lines, amount``.

    Lines are summed to customers, salespeople and days before they are
    compared, so a customer with many lines is few rows.
    """
    sales = sales.where(F.col("sale_date").isNotNull() & (F.col("customer_key") != UNKNOWN_KEY) & (F.col("employee_key") != UNKNOWN_KEY))
    orders = sales.select("customer_key", "employee_key", "order_id", "sale_date").distinct()
    last = sales.groupBy("employee_key").agg(F.max("sale_date").alias("last_sale"))
    ends = orders.select("customer_key", "employee_key").distinct().join(last, "employee_key")

    # Orders of each customer with each salesperson in the time before a last sale, whoever's it was.
    before = (F.col("sale_date") <= F.col("last_sale")) & (F.col("sale_date") >= F.date_sub("last_sale", days))
    windows = ends.select("customer_key", "last_sale").distinct()
    counts = orders.join(windows, "customer_key").where(before).groupBy("customer_key", "last_sale", "employee_key").agg(
        F.count_distinct("order_id").alias("orders"))
    most = F.max("orders").over(Window.partitionBy("customer_key", "last_sale"))
    regular = counts.withColumn("most", most).where("orders = most").join(ends, ["customer_key", "employee_key", "last_sale"]).select(
        "customer_key", "employee_key", "last_sale")

    daily = sales.groupBy("customer_key", F.col("employee_key").alias("successor_key"), "sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    moved = regular.join(daily, "customer_key").where(F.col("sale_date") > F.col("last_sale")).groupBy("employee_key", "successor_key").agg(
        F.count_distinct("customer_key").alias("moved_customers"), F.sum("lines").alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"))
    customers = regular.groupBy("employee_key", "last_sale").agg(F.count(F.lit(1)).alias("regular_customers"))
    return moved.join(customers, "employee_key").select(
        "employee_key", "successor_key", "last_sale", "regular_customers", "moved_customers", "lines", "amount")
