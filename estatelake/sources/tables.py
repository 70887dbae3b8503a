"""Declared schemas of the raw sources and the tables the jobs maintain, and how to read them.

Raw sources are read with their declared schema, so a file that drifts from it fails or
yields NULLs instead of silently changing column types downstream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw inputs as the catalogue receives them.
RAW_SCHEMAS: dict[str, str] = {
    "saved_searches": (
        "search_id string, location string, offering_type string, price_min bigint, "
        "price_max bigint, area_min int, area_max int, plot_min int, plot_max int, "
        "object_type string, energy_label string, radius_km int, centre_lat double, "
        "centre_lon double, sort string, max_pages int"
    ),
    "search_pages": (
        "response_id bigint, search_id string, run_at timestamp, page int, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "listing_records": (
        "fetch_id bigint, requested_id string, fetched_at timestamp, error string, "
        "global_id string, tiny_id string, offering_type string, "
        "address struct<title: string, city: string, postcode: string, province: string, "
        "neighbourhood: string, municipality: string>, "
        "price struct<amount: bigint, formatted: string>, "
        "areas struct<living: int, plot: int>, "
        "rooms struct<total: int, bedrooms: int>, "
        "property_details struct<object_type: string, construction_type: string, "
        "construction_year: string, house_type: string, energy_label: string, status: string, "
        "features: map<string, boolean>>, "
        "location struct<latitude: double, longitude: double>, "
        "urls struct<full: string>, "
        "media struct<photos: array<struct<id: string>>>, "
        "brokers array<struct<id: string, name: string>>, "
        "description string, publication_date string, "
        "insights struct<views: int, saves: int>"
    ),
    "price_events": (
        "global_id string, price bigint, human_price string, date string, timestamp string, "
        "source string, status string, fetch_id bigint, fetched_at timestamp"
    ),
    "ratings": (
        "global_id string, elo_rating double, comparison_count int, wins int, losses int, "
        "created_at timestamp, updated_at timestamp"
    ),
    "comparisons": (
        "id bigint, listing_a_id string, listing_b_id string, winner_id string, "
        "elo_a_before double, elo_b_before double, elo_a_after double, elo_b_after double, "
        "created_at timestamp"
    ),
    "model_runs": (
        "run_id string, experiment string, status string, start_time timestamp, "
        "end_time timestamp, params map<string, string>, metrics map<string, double>, "
        "model_uri string"
    ),
    "predictions": (
        "score_id bigint, global_id string, predicted_elo double, run_id string, scored_at timestamp"
    ),
    "check_results": (
        "result_id bigint, invocation_id string, check_id string, table_name string, "
        "column_name string, check_type string, status string, failures bigint, "
        "created_at timestamp"
    ),
    "check_artifacts": (
        "unique_id string, name string, check_type string, table_name string, "
        "column_name string, severity string, generated_at timestamp, invocation_id string"
    ),
}

# Tables the jobs write, with their keys.
SEARCH_RESULTS = (
    "global_id string, title string, city string, postcode string, province string, "
    "neighbourhood string, price bigint, living_area int, plot_area int, bedrooms int, "
    "rooms int, energy_label string, object_type string, offering_type string, "
    "construction_type string, publish_date string, broker_id string, broker_name string, "
    "raw_json string, ingested_at timestamp, last_seen_at timestamp, is_active boolean"
)
LISTING_DETAILS = (
    "global_id string, tiny_id string, title string, city string, postcode string, "
    "province string, neighbourhood string, municipality string, price bigint, "
    "price_formatted string, status string, offering_type string, object_type string, "
    "house_type string, construction_type string, construction_year string, "
    "energy_label string, living_area int, plot_area int, bedrooms int, rooms int, "
    "description string, publication_date string, latitude double, longitude double, "
    "has_garden boolean, has_balcony boolean, has_solar_panels boolean, "
    "has_heat_pump boolean, has_roof_terrace boolean, is_energy_efficient boolean, "
    "is_monument boolean, url string, photo_count int, views int, saves int, "
    "raw_json string, ingested_at timestamp, last_fetched_at timestamp, is_stale boolean"
)
PRICE_HISTORY = (
    "global_id string, price bigint, human_price string, date string, timestamp string, "
    "source string, status string, ingested_at timestamp"
)
LISTINGS_MART = (
    "global_id string, tiny_id string, url string, title string, city string, "
    "postcode string, province string, neighbourhood string, municipality string, "
    "latitude double, longitude double, object_type string, house_type string, "
    "offering_type string, construction_type string, construction_year string, "
    "energy_label string, living_area int, plot_area int, bedrooms int, rooms int, "
    "has_garden boolean, has_balcony boolean, has_solar_panels boolean, "
    "has_heat_pump boolean, has_roof_terrace boolean, is_energy_efficient boolean, "
    "is_monument boolean, current_price bigint, latest_asking_price bigint, "
    "latest_asking_date string, sold_price bigint, sold_date string, is_sold boolean, "
    "photo_count int, views int, saves int, status string, publication_date string, "
    "ingested_at timestamp, price_per_sqm bigint"
)
PREDICTIONS = "global_id string, predicted_elo double, run_id string, scored_at timestamp, score_id bigint"
REJECTED_PREDICTIONS = f"{PREDICTIONS}, broken string"
SCORING_BATCHES = ("scored_at timestamp, run_id string, scored bigint, first_scored bigint, elo_mean double, "
                   "elo_std double")
NOTIFIED = "global_id string, notified_at timestamp"
SAMPLE = "global_id string"


@dataclass(frozen=True)
class TableSpec:
    """A maintained table: its name, schema, key and the defaults of omitted columns."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T._parse_datatype_string(self.ddl)

    @property
    def columns(self) -> list[str]:
        """Top-level column names, read from the DDL text so no session is needed."""
        names, depth, start = [], 0, 0
        for i, ch in enumerate(self.ddl + ","):
            if ch in "<(":
                depth += 1
            elif ch in ">)":
                depth -= 1
            elif ch == "," and depth == 0:
                names.append(self.ddl[start:i].split()[0])
                start = i + 1
        return names


SPECS: dict[str, TableSpec] = {
    "search_results": TableSpec("search_results", SEARCH_RESULTS, ("global_id",), ("global_id",),
                                {"is_active": True}),
    "listing_details": TableSpec("listing_details", LISTING_DETAILS, ("global_id", "status"),
                                 ("global_id",), {"is_stale": False}),
    "price_history": TableSpec("price_history", PRICE_HISTORY,
                               ("global_id", "date", "source", "status"), ("global_id",)),
    "listings_mart": TableSpec("listings_mart", LISTINGS_MART, ("global_id",), ("global_id",)),
    "predictions": TableSpec("predictions", PREDICTIONS, ("global_id",),
                             ("global_id", "predicted_elo", "run_id", "scored_at")),
    "rejected_predictions": TableSpec("rejected_predictions", REJECTED_PREDICTIONS),
    "rejected_listings": TableSpec("rejected_listings",
                                   "global_id string, fetch_id bigint, broken string, day date", ("fetch_id",)),
    "rejected_responses": TableSpec("rejected_responses", "response_id bigint, http_status int, reason string"),
    "price_history_loads": TableSpec("price_history_loads", "fetched_at timestamp, rows_written bigint", ("fetched_at",)),
    "job_counts": TableSpec("job_counts", "table_name string, counts map<string, bigint>, counted_at timestamp"),
    "check_results": TableSpec("check_results", RAW_SCHEMAS["check_results"]),
    "check_artifacts": TableSpec("check_artifacts", RAW_SCHEMAS["check_artifacts"], ("unique_id",)),
    "scoring_batches": TableSpec("scoring_batches", SCORING_BATCHES, ("scored_at", "run_id")),
    "model_runs": TableSpec("model_runs", RAW_SCHEMAS["model_runs"] + ", importances map<string, bigint>",
                            ("run_id",), ("run_id", "experiment", "status")),
    "preference_weights": TableSpec("preference_weights", "feature string, weight double, mean double, spread double",
                                    ("feature",), ("feature", "weight")),
    "listing_ratings": TableSpec("listing_ratings", "global_id string, comparisons bigint, rating double",
                                 ("global_id",), ("global_id", "comparisons", "rating")),
    "notified": TableSpec("notified", NOTIFIED, ("global_id",), ("global_id",)),
    "sample_listings": TableSpec("sample_listings", SAMPLE, ("global_id",), ("global_id",)),
    "comparisons": TableSpec("comparisons", RAW_SCHEMAS["comparisons"], ("id",),
                             ("id", "listing_a_id", "listing_b_id", "winner_id", "elo_a_before",
                              "elo_b_before", "elo_a_after", "elo_b_after")),
    "rejected_comparisons": TableSpec("rejected_comparisons", RAW_SCHEMAS["comparisons"]),
}


def raw_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str, declared: bool = True) -> DataFrame:
    """Read one raw source from ``base``; with ``declared`` the declared schema is imposed."""
    reader = spark.read
    if declared:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(raw_path(base, name))


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)
