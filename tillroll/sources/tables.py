"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (rather than inferring one) keeps types stable
across files and lets Parquet column pruning and filter pushdown work from
the first scan.  Every column is nullable: the raw tables are dirty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_DDL = {
    # Clickstream of a web shop.
    "page_events": "visit_id string, cookie_id string, page_id bigint, event_type int, "
                   "sequence_number int, event_time timestamp_ntz",
    "page_hierarchy": "page_id bigint, page_name string, product_category string, product_id bigint",
    "campaigns": "campaign_id bigint, campaign_name string, start_date timestamp_ntz, end_date timestamp_ntz",
    "web_users": "user_id bigint, cookie_id string, start_date timestamp_ntz",
    # Bank accounts and node allocations.
    "customer_transactions": "customer_id bigint, txn_date date, txn_type string, txn_amount bigint",
    "customer_nodes": "customer_id bigint, region_id int, node_id int, start_date date, end_date date",
    # Subscription change log.
    "subscriptions": "customer_id bigint, plan_id int, start_date date",
    # Weekly sales totals.
    "weekly_sales": "week_date string, region string, platform string, segment string, "
                    "customer_type string, transactions int, sales bigint",
    # Food delivery.
    "customer_orders": "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, "
                       "extras string, order_time timestamp_ntz",
    "runner_orders": "order_id bigint, runner_id bigint, pickup_time string, distance string, "
                     "duration string, cancellation string",
    "pizza_recipes": "pizza_id bigint, pizza_name string, toppings string",
    "runners": "runner_id bigint, registration_date date",
    "ratings": "order_id bigint, rating int, rated_at timestamp_ntz",
    # Product tree, prices and sales lines of a shop system.
    "product_records": "id bigint, kind string, record_time timestamp_ntz, parent_id bigint, level_text string, "
                       "product_id bigint, price bigint, txn_id bigint, qty int, discount int",
    # Monthly interest metrics.
    "interest_metrics": "interest_id bigint, month_year string, composition double, index_value double, "
                        "ranking bigint, percentile_ranking double",
    "interest_map": "id bigint, interest_name string, interest_summary string, "
                    "created_at timestamp_ntz, last_modified timestamp_ntz",
    # Shared order tables.
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
              "o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
                "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
                "l_linestatus string, l_shipdate timestamp_ntz",
}

# Schemas as DDL text, which readers accept directly.
SCHEMAS: dict[str, str] = dict(_DDL)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
