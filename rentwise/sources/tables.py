"""The seven rental tables: declared schemas and loaders.

Every job reads its inputs with a declared schema instead of inferring one, so a
file with a drifted type fails at the scan instead of silently changing results
downstream.  Loaders return lazy DataFrames; the jobs select the few columns
they need, and Catalyst prunes the Parquet scan down to those columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RENTAL_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("rental_date", T.TimestampNTZType()),
    T.StructField("inventory_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("return_date", T.TimestampNTZType()),
    T.StructField("staff_id", T.IntegerType()),
    T.StructField("last_update", T.TimestampNTZType()),
])

INVENTORY_SCHEMA = T.StructType([
    T.StructField("inventory_id", T.LongType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("last_update", T.TimestampNTZType()),
])

FILM_SCHEMA = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("language_id", T.IntegerType()),
    T.StructField("rental_duration", T.IntegerType()),
    T.StructField("rental_rate", T.DecimalType(4, 2)),
    T.StructField("length", T.IntegerType()),
    T.StructField("replacement_cost", T.DecimalType(5, 2)),
    T.StructField("rating", T.StringType()),
    T.StructField("special_features", T.ArrayType(T.StringType())),
    T.StructField("last_update", T.TimestampNTZType()),
])

FILM_CATEGORY_SCHEMA = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("last_update", T.TimestampNTZType()),
])

CATEGORY_SCHEMA = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("last_update", T.TimestampNTZType()),
])

FILM_ACTOR_SCHEMA = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("actor_id", T.LongType()),
    T.StructField("last_update", T.TimestampNTZType()),
])

ACTOR_SCHEMA = T.StructType([
    T.StructField("actor_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("last_update", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "rental": RENTAL_SCHEMA,
    "inventory": INVENTORY_SCHEMA,
    "film": FILM_SCHEMA,
    "film_category": FILM_CATEGORY_SCHEMA,
    "category": CATEGORY_SCHEMA,
    "film_actor": FILM_ACTOR_SCHEMA,
    "actor": ACTOR_SCHEMA,
}

#: Payments, which only some jobs read.
PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("staff_id", T.IntegerType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("amount", T.DecimalType(6, 2)),
    T.StructField("payment_date", T.TimestampNTZType()),
])

#: Type of sums of money.
MONEY = "decimal(16,2)"

RENTAL_COLUMNS = [f.name for f in RENTAL_SCHEMA.fields]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the seven tables from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_payments(spark: SparkSession, root: str) -> DataFrame:
    """Read the payment table from ``root`` with its declared schema."""
    return spark.read.schema(PAYMENT_SCHEMA).parquet(table_path(root, "payment"))


def distinct_payments(payment: DataFrame) -> DataFrame:
    """Each payment once, as repeated rows are copies: ``payment_id, customer_id, rental_id, amount, payment_date``."""
    return payment.select("payment_id", "customer_id", "rental_id", F.col("amount").cast(MONEY).alias("amount"),
                          "payment_date").distinct()


@dataclass(frozen=True)
class RentalTables:
    """The seven input tables as lazy DataFrames.

    ``rental`` is the fact table and the only one that grows fast; the others
    form the catalogue.  Any of them may be replaced, for example by a cleaned
    rental table or by a micro-batch of a rental stream.
    """

    rental: DataFrame
    inventory: DataFrame
    film: DataFrame
    film_category: DataFrame
    category: DataFrame
    film_actor: DataFrame
    actor: DataFrame

    def with_rental(self, rental: DataFrame) -> "RentalTables":
        return RentalTables(rental, self.inventory, self.film, self.film_category,
                            self.category, self.film_actor, self.actor)


def load_tables(spark: SparkSession, root: str) -> RentalTables:
    """Load all seven tables from ``root`` with their declared schemas."""
    return RentalTables(**{name: read_table(spark, root, name) for name in SCHEMAS})


def tables_from_frames(frames: dict[str, DataFrame]) -> RentalTables:
    """Bundle already-built DataFrames (catalog tables, test rows) as the seven tables."""
    return RentalTables(**{name: frames[name] for name in SCHEMAS})
