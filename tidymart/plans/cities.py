"""Fill cities that the postal lookup doesn't know from other rows with the same postal code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidymart.functions.text import is_sentinel
from tidymart.operators.lookups import most_frequent, repair_by_lookup
from tidymart.plans.cleaning import clean_users, clean_web_events
from tidymart.plans.model import UNKNOWN_CITY
from tidymart.session import new_location, stored
from tidymart.sources.sinks import write_tables
from tidymart.sources.tables import load_postal_lookup, load_table, table_path

PLACE = ("state", "postal_code")


def city_evidence(users: DataFrame, events: DataFrame, places: DataFrame) -> DataFrame:
    """(state, postal_code, city, n): the most frequent known city of each of ``places`` in the raw rows.

    Copies of an event count once. Rows of other places are left out before the events are compared.
    """
    known = F.col("city").isNotNull() & (F.col("city") != UNKNOWN_CITY) & ~is_sentinel("city")
    own, others = (df.where(known).join(places, list(PLACE), "left_semi").select("id", *PLACE, "city") for df in (users, events))
    return most_frequent(own.unionByName(others.distinct()), PLACE, "city")


def infer_unknown_cities_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned users and events with inferred cities; returns (table_name, id, city, evidence_rows) per row that needed one.

    These are the rows whose missing city the lookup didn't repair. Without evidence, their city stays Unknown
    in the tables and is null in the report. All other cities stay as cleaned.
    """
    lookup = load_postal_lookup(spark, table_path(data_dir, "postal_lookup"), named=False)
    raw = {n: load_table(spark, data_dir, n) for n in ("shop_users", "web_events")}
    marked = {n: df.withColumn("missing", is_sentinel("city")) for n, df in raw.items()}
    cleaned = {"shop_users": clean_users(marked["shop_users"], lookup), "web_events": clean_web_events(marked["web_events"], lookup)}
    open_rows = F.col("missing") & (F.col("city") == UNKNOWN_CITY)
    rows = [df.where(open_rows).select(F.lit(n).alias("table_name"), "id", *PLACE) for n, df in cleaned.items()]
    todo = stored(rows[0].unionByName(rows[1]).distinct(), "unknown-cities")
    evidence = stored(city_evidence(*raw.values(), todo.select(*PLACE).distinct()), "city-evidence")
    on = [(F.col(c), c) for c in PLACE]
    filled = {n: repair_by_lookup(df, "city", evidence, on, "city", open_rows).drop("missing") for n, df in cleaned.items()}
    write_tables(filled, out_dir or new_location(spark, "inferred-cities"))
    return todo.join(evidence, list(PLACE), "left").select("table_name", "id", "city", F.coalesce("n", F.lit(0)).alias("evidence_rows"))
