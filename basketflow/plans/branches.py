"""Files of branch shops: CSV records whose columns differ from file to file.

Each row of ``branch_extracts`` is one record of a file with that file's
header line.  Records are split into fields, checked, typed by the column they
belong to, given the defaults of columns that their file leaves out, and merged
into the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.lookup import lookup_join
from basketflow.plans.loading import merge_inventory
from basketflow.session import output_dir
from basketflow.sources.extracts import Extracts
from basketflow.sources.outputs import write_run
from basketflow.sources.schemas import INVENTORY

# A field in double quotes with doubled quotes inside, or one without any quote.
# Each quantifier is possessive, so a long field costs no stack.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

AS_OF = "2026-07-01 00:00:00"

#: Declared defaults as text, by table; NOW is the time of the load.
NOW = "now"
DECLARED_DEFAULTS = {
    "inventory": {"quantity_reserved": "0", "reorder_level": "50", "created_at": NOW, "updated_at": NOW},
    "delivery_personnel": {"total_deliveries": "0", "status": "available", "hired_date": NOW, "is_active": "true"},
    "customer_orders": {"order_date": NOW, "discount_amount": "0", "tax_amount": "0", "payment_status": "pending",
                        "order_status": "pending", "created_at": NOW, "updated_at": NOW},
}


def split_fields(line: Column) -> Column:
    """The fields of a well-formed CSV record: NULL where empty, '' for ``""``."""
    # A comma put before the record makes every match begin with one.
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD})"), F.lit(1))
    return F.transform(fields, lambda f: F.when(f.startswith('"'), F.replace(
        F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).when(f != "", f))


def parse_records(extracts: DataFrame) -> DataFrame:
    """Each record once, with its ``columns`` and ``fields`` or the ``reason`` why it is rejected.

    Rows with equal ``line_no`` are copies.  A record is rejected whole when a
    quote is never closed or stands inside a field, or when it has more or
    fewer fields than its header.
    """
    once = extracts.dropDuplicates(["line_no"])
    well_formed = F.concat(F.lit(","), F.col("record")).rlike(rf"\A(?:,(?:{FIELD}))*+\z")
    quotes = F.length("record") - F.length(F.replace("record", F.lit('"'), F.lit("")))
    split = once.withColumns({"columns": split_fields(F.col("header")), "fields": split_fields(F.col("record"))})
    reason = (F.when(quotes % 2 == 1, "a quote is not closed").when(~well_formed, "a quote inside a field")
              .when(F.size("fields") > F.size("columns"), "more fields than its header")
              .when(F.size("fields") < F.size("columns"), "fewer fields than its header"))
    return split.withColumn("reason", reason)


def accepted_values(records: DataFrame) -> DataFrame:
    """One row per accepted record and column that its header names."""
    pairs = F.explode(F.arrays_zip("columns", "fields")).alias("pair")
    return (records.where("reason IS NULL").select("line_no", "table_name", pairs)
            .select("line_no", "table_name", F.col("pair.columns").alias("column_name"), F.col("pair.fields").alias("value")))


BOOLEAN_WORDS = ["True", "False", "TRUE", "FALSE", "true", "false"]


def infer_booleans(values: DataFrame) -> DataFrame:
    """Read a column as boolean when any of its values, in any file, spells true or false.

    Other values of such a column have no boolean value.  Columns are decided
    by one aggregate; the decisions, a row for each column, meet the values.
    """
    spelled = F.coalesce(F.col("value").isin(BOOLEAN_WORDS), F.lit(False))
    decided = values.groupBy("table_name", "column_name").agg(F.bool_or(spelled).alias("is_boolean"))
    return lookup_join(values, decided, ["table_name", "column_name"], "inner").select(
        "line_no", "table_name", "column_name", F.col("value").alias("text_value"), "is_boolean",
        F.when(F.col("is_boolean") & spelled, F.lower("value") == "true").alias("boolean_value"))


def read_timestamp(text: Column) -> Column:
    """A day, alone or with a time of day to the microsecond, without a zone; NULL for any other text."""
    form = r"\A\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?\z"
    return F.when(text.rlike(form), text.try_cast("timestamp_ntz"))


def infer_timestamps(values: DataFrame) -> DataFrame:
    """Read the columns whose names contain 'date' or 'time', in any case, as timestamps."""
    return (values.where(F.lower("column_name").rlike("date|time"))
            .select("line_no", "table_name", "column_name", F.col("value").alias("text_value"),
                    read_timestamp(F.col("value")).alias("timestamp_value")))


def column_defaults(records: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The columns with a declared default, for every accepted record.

    The default stands in only for a column that the file's header leaves out;
    a value that was sent stays, also an empty one.
    """
    declared = F.create_map(*[x for table, defaults in DECLARED_DEFAULTS.items() for x in (F.lit(table), F.array(*[
        F.struct(F.lit(c).alias("name"), F.lit(as_of if v == NOW else v).alias("value")) for c, v in defaults.items()]))])
    rows = records.where("reason IS NULL").select("line_no", "table_name", "columns", "fields",
                                                  F.explode(F.try_element_at(declared, F.col("table_name"))).alias("default"))
    place = F.array_position("columns", F.col("default.name"))
    return rows.select(
        "line_no", "table_name", F.col("default.name").alias("column_name"),
        F.when(place > 0, F.get("fields", (place - 1).cast("int"))).otherwise(F.col("default.value")).alias("value"),
        (place == 0).alias("defaulted"))


def read_whole_number(text: Column, kind: str) -> Column:
    """A whole number of type ``kind``, also written as 12.0 or padded; NULL for any other text."""
    return F.regexp_extract(text, r"\A\s*([+-]?\d+)(?:\.0+)?\s*\z", 1).try_cast(kind)


def typed_stock(records: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Accepted stock records as rows of the stock table, file position kept.
    Columns that a file leaves out take their declared default, else NULL."""
    def column(name: str, kind: str) -> Column:
        place = F.array_position("columns", F.lit(name))
        default = DECLARED_DEFAULTS["inventory"].get(name)
        text = F.when(place > 0, F.get("fields", (place - 1).cast("int"))).otherwise(F.lit(as_of if default == NOW else default))
        if kind == "timestamp_ntz":
            return read_timestamp(text).alias(name)
        return (text if kind == "string" else read_whole_number(text, kind)).alias(name)

    own = [f for f in INVENTORY.fields if f.name not in ("extract_date", "line_no")]
    return (records.where("reason IS NULL AND table_name = 'inventory'")
            .select(*[column(f.name, f.dataType.simpleString()) for f in own], "extract_date", "line_no"))


def load_stock(stored: DataFrame, stock: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge typed stock records into the stored stock; also returns the
    records that are rejected, with the reason."""
    reason = (F.when(F.col("inventory_id").isNull(), "no stock id")
              .when(F.col("quantity_available").isNull(), "no readable quantity").when(F.col("quantity_available") < 0, "negative quantity"))
    judged = stock.withColumn("reason", reason)
    return merge_inventory(judged.where("reason IS NULL").drop("reason"), stored), judged.where("reason IS NOT NULL")


# SQL statements of the results ---------------------------------------------------

_SQL_FIELD = '"[^"]*(?:""[^"]*)*"|[^",]*'
RECORDS_SQL = f"""
WITH once AS (SELECT * FROM branch_extracts QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY file_id) = 1),
split AS (SELECT *, regexp_extract_all(',' || header, ',({_SQL_FIELD})', 1) AS names,
                 regexp_extract_all(',' || record, ',({_SQL_FIELD})', 1) AS parts FROM once
          WHERE regexp_full_match(',' || record, '(?:,(?:{_SQL_FIELD}))*')),
records AS (SELECT line_no, extract_date, table_name, list_transform(names, lambda f: trim(f, '"')) AS names,
                   list_transform(parts, lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"')
                                                        WHEN f <> '' THEN f END) AS parts
            FROM split WHERE len(names) = len(parts)),
vals AS (SELECT line_no, table_name, unnest(names) AS column_name, unnest(parts) AS value FROM records)
"""
PARSE_CSV_EXTRACTS_SQL = RECORDS_SQL + "SELECT * FROM vals"
INFER_BOOLEANS_SQL = RECORDS_SQL + """
, spelled AS (SELECT *, coalesce(value IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false'), false) AS word FROM vals),
decided AS (SELECT *, bool_or(word) OVER (PARTITION BY table_name, column_name) AS is_boolean FROM spelled)
SELECT line_no, table_name, column_name, value AS text_value, is_boolean,
       CASE WHEN word THEN lower(value) = 'true' END AS boolean_value
FROM decided
"""
_SQL_TIME = "CASE WHEN regexp_full_match({0}, '\\d{{4}}-\\d{{2}}-\\d{{2}}(?:[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(?:\\.\\d{{1,6}})?)?') THEN try_cast({0} AS TIMESTAMP) END"
INFER_TIMESTAMPS_SQL = RECORDS_SQL + f"""
SELECT line_no, table_name, column_name, value AS text_value, {_SQL_TIME.format('value')} AS timestamp_value
FROM vals WHERE column_name ILIKE '%date%' OR column_name ILIKE '%time%'
"""
COLUMN_DEFAULTS_SQL = RECORDS_SQL + ", defaults(table_name, column_name, value) AS (VALUES " + ", ".join(
    f"('{table}', '{c}', '{AS_OF if v == NOW else v}')" for table, own in DECLARED_DEFAULTS.items() for c, v in own.items()) + """)
SELECT r.line_no, r.table_name, d.column_name,
       CASE WHEN list_contains(names, d.column_name) THEN parts[list_position(names, d.column_name)] ELSE d.value END AS value,
       NOT list_contains(names, d.column_name) AS defaulted
FROM records r JOIN defaults d USING (table_name)
"""


def _stock_sql(name: str, kind: str) -> str:
    default = DECLARED_DEFAULTS["inventory"].get(name)
    text = f"CASE WHEN list_contains(names, '{name}') THEN parts[list_position(names, '{name}')] ELSE {repr(default) if default else 'NULL'} END"
    if kind == "timestamp_ntz":
        return f"{_SQL_TIME.format(f'({text})')} AS {name}"
    return f"{text} AS {name}" if kind == "string" else (
        f"try_cast(regexp_extract({text}, '^\\s*([+-]?\\d+)(?:\\.0+)?\\s*$', 1) AS {kind}) AS {name}")


LOAD_BRANCH_STOCK_SQL = RECORDS_SQL + f"""
, stock AS (SELECT {', '.join(_stock_sql(f.name, f.dataType.simpleString()) for f in INVENTORY.fields[:-2])}, extract_date, line_no, 1 AS batch
            FROM records WHERE table_name = 'inventory'),
rows AS (SELECT *, 0 AS batch FROM inventory UNION ALL BY NAME SELECT * FROM stock),
a AS (SELECT * FROM rows WHERE inventory_id IS NOT NULL AND quantity_available >= 0),
f AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY batch, extract_date, line_no) = 1),
l AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY batch DESC, extract_date DESC, line_no DESC) = 1)
SELECT inventory_id, f.product_id, l.quantity_available, l.quantity_reserved, f.reorder_level, l.last_restock_date, f.warehouse_location
FROM f JOIN l USING (inventory_id)
"""


# Jobs over a folder of extracts ------------------------------------------------

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(Extracts(spark, data_dir).raw("branch_extracts"))


def parse_csv_extracts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split all branch records, write accepted and rejected ones apart
    (rejected with the reason) and return the accepted values."""
    target = out_dir or f"{output_dir(spark)}/branch_records"
    judged = _records(spark, data_dir).withColumn("accepted", F.col("reason").isNull())
    return accepted_values(spark.read.parquet(write_run(judged, target, partition_by=["accepted"])))


def infer_booleans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_booleans(accepted_values(_records(spark, data_dir)))


def infer_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_timestamps(accepted_values(_records(spark, data_dir)))


def column_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_defaults(_records(spark, data_dir))


def load_branch_stock_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the branch shops' stock files into the stored stock, write the
    merged table and the rejected records with their reasons, and return the
    table.  It starts from the loader's stock table, so a rerun gives the same."""
    target = out_dir or f"{output_dir(spark)}/branch_stock"
    records = _records(spark, data_dir)
    merged, rejected = load_stock(merge_inventory(Extracts(spark, data_dir).raw("inventory")), typed_stock(records))
    broken = records.where("reason IS NOT NULL AND table_name = 'inventory'").select("line_no", "reason")
    write_run(rejected.select("line_no", "reason").union(broken), f"{target}/rejected")
    return spark.read.parquet(write_run(merged, f"{target}/inventory"))
