"""Keep rental aggregates current while rental files keep arriving.

Rental rows are read with Structured Streaming from a landing folder (declared
schema, files taken in arrival order); the catalogue tables are static and
joined to every micro-batch.  Running aggregates live in Spark's checkpointed
state store, so late rows are never dropped and a restart neither loses nor
repeats rows.  Each micro-batch's changed aggregates are added to a keyed output
table, tagged with the batch id, so replaying a batch after a failure leaves the
table unchanged.

State is kept in RocksDB: the distinct-rental state grows with the number of
rentals, and Spark's in-memory store copies all of it for every micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentwise.operators import enrich
from rentwise.operators.feed import merge_by_key, read_merged, read_versions
from rentwise.operators.ranking import asc, desc, top_k
from rentwise.plans.campaign import CAMPAIGN_COLUMNS, CampaignPlan
from rentwise.sources.tables import RENTAL_SCHEMA, RentalTables
from rentwise.workspace import own_stages, save_table

BATCH = "_batch"
#: Each micro-batch costs what it changes, not what the state holds.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def rental_stream(spark: SparkSession, landing: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Rental rows arriving as Parquet files under ``landing``, with the declared schema."""
    reader = spark.readStream.schema(RENTAL_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Queries started inside take :data:`STATE_SETTINGS`; the session's own settings come back after."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    try:
        for key, value in STATE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _join_copies(rentals: DataFrame, copies: DataFrame) -> DataFrame:
    """Rentals with the facts of their copies.

    Copies grow with the rentals, so this join never sends them whole to every executor.
    """
    return rentals.join(copies.hint("merge"), "inventory_id")


def _start(updates: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
           available_now: bool, name: str) -> StreamingQuery:
    writer = (updates.writeStream.outputMode("update").foreachBatch(handler)
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _state_settings(updates.sparkSession):
        return writer.start()


def _merger(spark: SparkSession, target: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(spark, batch.withColumn(BATCH, F.lit(batch_id).cast("long")), target, keys, BATCH)
    return merge


#: Columns of the output tables.
CATEGORY_COUNTS = "customer_id long, category_name string, rental_count long, latest_rental_date timestamp_ntz"
FILM_COUNTS = "customer_id long, film_id long, rental_count long, latest_rental_date timestamp_ntz"
FILM_RENTALS = "film_id long, rental_count long"
TOP_CATEGORIES = "customer_id long, category_name string, rental_count long, category_rank long"


def read_category_counts(spark: SparkSession, output: str) -> DataFrame:
    """What :func:`start_category_counts` has counted so far."""
    return read_merged(spark, output, CATEGORY_COUNTS)


def read_film_popularity(spark: SparkSession, output: str) -> DataFrame:
    """What :func:`start_film_popularity` has counted so far."""
    return read_merged(spark, output, FILM_RENTALS)


# ---- running aggregates ------------------------------------------------------

def category_count_updates(rentals: DataFrame, catalogue: RentalTables) -> DataFrame:
    """Running rentals and latest date per customer and category name."""
    copies = enrich.copy_categories(catalogue, "inner").select("inventory_id", "category_name")
    joined = _join_copies(rentals.select("customer_id", "rental_date", "inventory_id"), copies)
    return joined.groupBy("customer_id", "category_name").agg(
        F.count(F.lit(1)).alias("rental_count"), F.max("rental_date").alias("latest_rental_date"))


def customer_film_updates(rentals: DataFrame, catalogue: RentalTables) -> DataFrame:
    """Running rentals and latest date per customer and catalogued film."""
    copies = catalogue.inventory.select("inventory_id", "film_id").join(
        catalogue.film.select("film_id"), "film_id")
    joined = _join_copies(rentals.select("customer_id", "rental_date", "inventory_id"), copies)
    return joined.groupBy("customer_id", "film_id").agg(
        F.count(F.lit(1)).alias("rental_count"), F.max("rental_date").alias("latest_rental_date"))


def film_distinct_rental_updates(rentals: DataFrame, catalogue: RentalTables) -> DataFrame:
    """Running distinct rental ids per film with a cast; repeats and versions count once."""
    cast_films = enrich.film_cast(catalogue).select("film_id").distinct()
    copies = (catalogue.inventory.select("inventory_id", "film_id")
              .join(catalogue.film.select("film_id"), "film_id")
              .join(cast_films, "film_id", "left_semi"))
    pairs = _join_copies(rentals.select("rental_id", "inventory_id"), copies)
    return (pairs.select("film_id", "rental_id").dropDuplicates(["film_id", "rental_id"])
            .groupBy("film_id").agg(F.count(F.lit(1)).alias("rental_count")))


def start_category_counts(spark: SparkSession, rentals: DataFrame, catalogue: RentalTables,
                          output: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Maintain ``customer_id, category_name, rental_count, latest_rental_date`` at ``output``."""
    merge = _merger(spark, output, ["customer_id", "category_name"])
    return _start(category_count_updates(rentals, catalogue), checkpoint, merge, available_now,
                  "category_counts")


def start_film_popularity(spark: SparkSession, rentals: DataFrame, catalogue: RentalTables,
                          output: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Maintain ``film_id, rental_count`` (distinct rentals of films with a cast) at ``output``."""
    merge = _merger(spark, output, ["film_id"])
    return _start(film_distinct_rental_updates(rentals, catalogue), checkpoint, merge,
                  available_now, "film_distinct_rentals")


def start_top_categories(spark: SparkSession, rentals: DataFrame, catalogue: RentalTables,
                         output: str, checkpoint: str, keep: int = 2,
                         available_now: bool = False) -> StreamingQuery:
    """Maintain each customer's ``keep`` favourite categories at ``output``/top.

    Every micro-batch merges the changed category counts into ``output``/counts,
    re-ranks only the customers it touched, and merges their new top rows.  A
    customer never loses a category, so every rank once filled stays filled and
    the merge by (customer, rank) replaces exactly the rows that changed.

    Counts only grow, so a category that did not change cannot overtake the
    favourites so far: the new favourites are among those and the changed
    categories, and the table of all counts is not read.  A restart must
    therefore keep the same ``keep``.
    """
    counts_path, top_path = f"{output}/counts", f"{output}/top"

    def handle(batch: DataFrame, batch_id: int) -> None:
        with own_stages(spark):
            changed = save_table(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), "changed-counts")
            merge_by_key(spark, changed, counts_path, ["customer_id", "category_name"], BATCH)
            favourites = read_versions(spark, top_path, CATEGORY_COUNTS, only=changed.select("customer_id").distinct())
            # Older versions of a favourite have smaller counts and earlier dates.
            counts = (changed.select(*favourites.columns).unionByName(favourites).repartition("customer_id")
                      .groupBy("customer_id", "category_name")
                      .agg(F.max("rental_count").alias("rental_count"),
                           F.max("latest_rental_date").alias("latest_rental_date")))
            top = top_k(counts, ["customer_id"],
                        [desc("rental_count"), desc("latest_rental_date"), asc("category_name")], keep, "category_rank")
            merge_by_key(spark, top.withColumn(BATCH, F.lit(batch_id).cast("long")), top_path,
                         ["customer_id", "category_rank"], BATCH)

    return _start(category_count_updates(rentals, catalogue), checkpoint, handle, available_now,
                  "top_categories")


def read_top_categories(spark: SparkSession, output: str) -> DataFrame:
    """Each customer's favourite categories so far."""
    return read_merged(spark, f"{output}/top", TOP_CATEGORIES)


class CampaignRefresh:
    """Keep the campaign table current from a rental stream.

    Two running aggregates, rentals per customer and film and distinct rentals
    per film, are maintained by streaming queries with checkpointed state.
    :meth:`publish` rebuilds the campaign table from those aggregates and the
    catalogue, which is small next to the rental history, and replaces the
    published table.  Calling :meth:`refresh` after new files land processes
    exactly the new rows and republishes.
    """

    def __init__(self, spark: SparkSession, catalogue: RentalTables, landing: str,
                 workdir: str, output: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.catalogue = catalogue
        self.landing = landing
        self.workdir = workdir.rstrip("/")
        self.output = output
        self.max_files = max_files_per_trigger

    @property
    def _cfc(self) -> str:
        return f"{self.workdir}/customer_film_counts"

    @property
    def _fdr(self) -> str:
        return f"{self.workdir}/film_distinct_rentals"

    def start(self, available_now: bool = False) -> list[StreamingQuery]:
        rentals = rental_stream(self.spark, self.landing, self.max_files)
        checkpoint = f"{self.workdir}/checkpoints"
        cfc = _start(customer_film_updates(rentals, self.catalogue), checkpoint,
                     _merger(self.spark, self._cfc, ["customer_id", "film_id"]),
                     available_now, "customer_film_counts")
        fdr = _start(film_distinct_rental_updates(rentals, self.catalogue), checkpoint,
                     _merger(self.spark, self._fdr, ["film_id"]),
                     available_now, "film_distinct_rentals")
        return [cfc, fdr]

    def campaign(self) -> DataFrame:
        """The campaign table over the aggregates processed so far."""
        base = {
            "customer_film_counts": read_merged(self.spark, self._cfc, FILM_COUNTS),
            "film_distinct_rentals": read_merged(self.spark, self._fdr, FILM_RENTALS),
        }
        return CampaignPlan(self.catalogue, base=base).with_saved_picks().campaign_dataset

    def publish(self) -> None:
        with own_stages(self.spark):
            self.campaign().select(*CAMPAIGN_COLUMNS).write.mode("overwrite").parquet(self.output)

    def refresh(self) -> DataFrame:
        """Process every file landed so far, publish, and return the published table."""
        for query in self.start(available_now=True):
            query.awaitTermination()
        self.publish()
        return self.spark.read.parquet(self.output)
