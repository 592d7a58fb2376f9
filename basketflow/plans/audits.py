"""Audits of stored data: declared constraints and the order topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.plans import _sql
from basketflow.session import output_dir, run_concurrently
from basketflow.sources.extracts import Extracts
from basketflow.sources.outputs import write_run
from basketflow.sources.schemas import EXTRACTS, business_columns
from basketflow.streaming import events

# The constraints that the operational tables declare, by column.  A NULL
# breaks only a not-null rule.  Orders have a check of their own.
CHECKED_TABLES = [t for t in EXTRACTS if t != "customer_orders"]
NOT_NULL = {
    "categories": ["category_name"], "products": ["product_name", "price"],
    "customers": ["first_name", "last_name", "email"], "delivery_personnel": ["first_name", "last_name", "phone"],
    "order_items": ["quantity", "unit_price", "subtotal"], "inventory": ["quantity_available"],
}
CHECKS = {
    "price": "price < 0", "quantity_available": "quantity_available < 0", "quantity": "quantity <= 0",
    "rating": "rating NOT BETWEEN 0 AND 5", "delivery_rating": "delivery_rating NOT BETWEEN 0 AND 5",
}
MAX_LENGTH = {
    "phone": 20, "zip_code": 20, "status": 20, "delivery_status": 20,
    "unit": 50, "vehicle_type": 50, "license_number": 50,
    "category_name": 100, "first_name": 100, "last_name": 100, "city": 100, "state": 100, "warehouse_location": 100,
    "product_name": 200, "email": 200,
}
UNIQUE = {"categories": ["category_name"], "customers": ["email"]}
FOREIGN_KEYS = {
    "products": {"category_id": "categories"},
    "order_items": {"order_id": "customer_orders", "product_id": "products"},
    "deliveries": {"order_id": "customer_orders", "personnel_id": "delivery_personnel"},
    "inventory": {"product_id": "products"},
}


def judge_constraints(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """The rows of a table with ``broken``, the (column_name, rule) pairs that
    each breaks.  Of rows that share a unique value, that with the lowest id keeps it."""
    df, key = tables[table], EXTRACTS[table][1]
    columns = df.columns
    broken: list[tuple[str, str, Column]] = [(c, "not_null", F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    broken += [(c, "check", F.expr(rule)) for c, rule in CHECKS.items() if c in columns]
    broken += [(c, "length", F.char_length(c) > most) for c, most in MAX_LENGTH.items() if c in columns]
    for c in UNIQUE.get(table, []):
        lowest = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.min(key).alias(f"_lowest_{c}"))
        df = df.join(lowest, c, "left")
        broken.append((c, "unique", F.col(key) > F.col(f"_lowest_{c}")))
    for c, parent in FOREIGN_KEYS.get(table, {}).items():
        known = tables[parent].select(F.col(EXTRACTS[parent][1]).alias(c)).distinct().withColumn(f"_known_{c}", F.lit(True))
        df = df.join(known, c, "left")
        broken.append((c, "foreign_key", F.col(c).isNotNull() & F.col(f"_known_{c}").isNull()))
    rules = F.array(*[F.when(condition, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule")))
                      for c, rule, condition in broken])
    return df.select(*columns, F.array_compact(rules).alias("broken"))


def _constraints_sql() -> str:
    parts = []
    for table in CHECKED_TABLES:
        key, columns = EXTRACTS[table][1], business_columns(table)
        rules = [(c, "not_null", f"{c} IS NULL") for c in NOT_NULL.get(table, [])]
        rules += [(c, "check", rule) for c, rule in CHECKS.items() if c in columns]
        rules += [(c, "length", f"length({c}) > {most}") for c, most in MAX_LENGTH.items() if c in columns]
        rules += [(c, "unique", f"EXISTS (SELECT 1 FROM {table}_cur o WHERE o.{c} = t.{c} AND o.{key} < t.{key})")
                  for c in UNIQUE.get(table, [])]
        rules += [(c, "foreign_key", f"{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p}_cur p WHERE p.{EXTRACTS[p][1]} = t.{c})")
                  for c, p in FOREIGN_KEYS.get(table, {}).items()]
        parts += [f"SELECT '{table}' AS table_name, {key} AS row_id, '{c}' AS column_name, '{rule}' AS rule FROM {table}_cur t WHERE {condition}"
                  for c, rule, condition in rules]
    return _sql.current(*EXTRACTS) + "\n" + "\nUNION ALL ".join(parts)


OPERATIONAL_CONSTRAINT_CHECK_SQL = _constraints_sql()


def audit_order_events(log: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """What became of every order in the topic: how often it was sent, whether
    it is stored, and whether its first message agrees with its lines to the cent.
    Lines are summed per order before they meet the messages."""
    accepted, _ = events.parse_order_events(log)
    sent = (accepted.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min_by("total_amount", F.struct("log_time", "partition_id", "log_offset")).alias("event_total")))
    stored = orders.select("order_id").distinct().withColumn("stored", F.lit(True))
    lines = items.groupBy("order_id").agg(F.sum("subtotal").cast("decimal(20,2)").alias("lines_total"))
    return (sent.join(stored, "order_id", "left").join(lines, "order_id", "left")
            .select("order_id", "messages", F.coalesce("stored", F.lit(False)).alias("stored"), "event_total", "lines_total",
                    F.coalesce(F.col("event_total") == F.col("lines_total"), F.lit(False)).alias("total_matches")))


AUDIT_ORDER_EVENTS_SQL = _sql.current("order_items") + f""", {events.ACCEPTED_SQL},
first AS (SELECT order_id, total_amount AS event_total, count(*) OVER (PARTITION BY order_id) AS messages FROM ev WHERE order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_time, partition_id, log_offset) = 1),
lines AS (SELECT order_id, CAST(sum(subtotal) AS DECIMAL(20,2)) AS lines_total FROM order_items_cur GROUP BY 1)
SELECT order_id, messages, order_id IN (SELECT order_id FROM customer_orders) AS stored, event_total, lines_total,
       coalesce(event_total = lines_total, false) AS total_matches
FROM first LEFT JOIN lines USING (order_id)
"""


# Jobs over a folder of extracts ------------------------------------------------

def operational_constraint_check_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge the current rows of seven tables, write the accepted and the
    rejected rows of each apart, and return every broken rule."""
    x, target = Extracts(spark, data_dir), out_dir or f"{output_dir(spark)}/constraints"
    tables = {t: x.current(t) for t in EXTRACTS}

    def store(table: str) -> DataFrame:
        judged = judge_constraints(tables, table).withColumn("accepted", F.size("broken") == 0)
        return spark.read.parquet(write_run(judged, f"{target}/{table}", partition_by=["accepted"]))

    stored = run_concurrently({t: (lambda t=t: store(t)) for t in CHECKED_TABLES})
    found = None
    for table, df in stored.items():
        rows = (df.where("accepted = 'false'").select(F.col(EXTRACTS[table][1]).alias("row_id"), F.explode("broken").alias("b"))
                .select(F.lit(table).alias("table_name"), "row_id", "b.column_name", "b.rule"))
        found = rows if found is None else found.union(rows)
    return found


def audit_order_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return audit_order_events(x.raw("order_event_log"), x.raw("customer_orders"), x.current("order_items"))
