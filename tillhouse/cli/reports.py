"""Commands for analysing warehouse data and publishing or exporting the results."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tillhouse import settings
from tillhouse.analytics import (
    activity_clusters,
    affinity,
    buyers,
    customers,
    journeys,
    merchandise,
    prices,
    quality,
    sales,
    segment_quality,
    segment_reports,
    sketches,
    traffic,
)
from tillhouse.cli.options import (
    AS_OF_OPTION,
    OUTPUT_OPTIONS,
    PERIOD_OPTIONS,
    TABLE,
    Option,
    command,
    output_result,
    period_from_args,
)
from tillhouse.operators.catalog import key_violations
from tillhouse.operators.cleaning import drop_double_clicks
from tillhouse.plans import exports, features, increments, segmentation
from tillhouse.plans.loading import RAW_CATALOG
from tillhouse.plans.monthly import MonthlyTables
from tillhouse.plans.reports import publish_reports, warn_if_no_purchases
from tillhouse.sources.tables import Warehouse, period_partition_filter


class _ReportInputs:
    """Lazily loaded report inputs. A table is read only when a report needs it."""

    def __init__(self, warehouse: Warehouse, args: Namespace):
        self.warehouse = warehouse
        self.period = period_from_args(args)
        self.as_of = args.as_of
        self.seed = args.seed
        self._events = warehouse.events(args.table)
        self._clusters = args.clusters

    def events(self) -> DataFrame:
        return self._events.read()

    def season(self) -> DataFrame:
        events = self._events.read(period_partition_filter(self.period))
        warn_if_no_purchases(events, self.period)
        return events

    def table(self, name: str) -> DataFrame:
        return self.warehouse.table(name).read()

    def products(self) -> DataFrame:
        return self.warehouse.products().read()

    def activity(self) -> DataFrame:
        return customers.activity_features(self.events())

    def rfm(self) -> DataFrame:
        return customers.rfm_features(self.events(), self.as_of)

    def clusters(self, default: int) -> int:
        return default if self._clusters is None else self._clusters

    def clustered_users(self) -> DataFrame:
        k = self.clusters(settings.NUM_ACTIVITY_CLUSTERS)
        return activity_clusters.cluster_activity(self.activity(), k, self.seed)


REPORTS: dict[str, Callable[[_ReportInputs], DataFrame]] = {
    "event-types": lambda inputs: traffic.event_type_share(inputs.events()),
    "events-per-month": lambda inputs: traffic.monthly_event_counts(inputs.events()),
    "active-users": lambda inputs: traffic.rolling_active_users(inputs.events()),
    "daily-health": lambda inputs: quality.daily_health(inputs.events()),
    "duplicates": lambda inputs: quality.duplicate_audit(inputs.events()),
    "without-double-clicks": lambda inputs: drop_double_clicks(inputs.events()),
    "catalog-conflicts": lambda inputs: key_violations(inputs.table(RAW_CATALOG)),
    "coverage": lambda inputs: quality.enrichment_coverage(
        inputs.events(), inputs.products()
    ),
    "unmatched-products": lambda inputs: quality.unmatched_products(
        inputs.events(), inputs.products()
    ),
    "frequent-keys": lambda inputs: sketches.frequent_keys(inputs.events()),
    "approx-users": lambda inputs: sketches.approx_active_users(
        features.store_user_sketches(inputs.warehouse, inputs.events()).read()
    ),
    "approx-prices": lambda inputs: sketches.approx_price_quartiles(
        inputs.season(), inputs.period
    ),
    "approx-buyers": lambda inputs: sketches.approx_buyer_quartiles(
        inputs.season(), inputs.period
    ),
    "sales-trend": lambda inputs: sales.sales_trend(inputs.season(), inputs.period),
    "daily-buyers": lambda inputs: sales.daily_buyers(inputs.season(), inputs.period),
    "running-sales": lambda inputs: increments.DailySalesTable(inputs.warehouse).read(),
    "prices": lambda inputs: prices.price_distribution(inputs.season(), inputs.period),
    "price-outliers": lambda inputs: prices.price_outliers(
        inputs.season(), inputs.period
    ),
    "price-boxes": lambda inputs: prices.price_box_by_category(
        inputs.season(), inputs.products(), inputs.period
    ),
    "price-history": lambda inputs: prices.price_history(inputs.events()),
    "buyers": lambda inputs: buyers.buyer_stats(inputs.season(), inputs.period),
    "buyer-outliers": lambda inputs: prices.buyer_price_outliers(
        inputs.season(), inputs.period
    ),
    "histograms": lambda inputs: buyers.buyer_histograms(
        inputs.season(), inputs.period
    ),
    "top-spenders": lambda inputs: buyers.top_spenders(inputs.season(), inputs.period),
    "concentration": lambda inputs: buyers.revenue_concentration(
        inputs.season(), inputs.period
    ),
    "baskets": lambda inputs: buyers.basket_stats(inputs.season(), inputs.period),
    "categories": lambda inputs: merchandise.category_rollup(
        inputs.events(), inputs.products()
    ),
    "category-mix": lambda inputs: merchandise.event_mix_by_category(
        inputs.events(), inputs.products()
    ),
    "top-brands": lambda inputs: merchandise.top_brands_by_month(
        inputs.events(), inputs.products()
    ),
    "bought-together": lambda inputs: affinity.products_bought_together(
        inputs.events()
    ),
    "sessions": lambda inputs: journeys.session_summaries(inputs.events()),
    "funnel": lambda inputs: journeys.product_funnel(inputs.events()),
    "abandoned-carts": lambda inputs: journeys.abandoned_carts(inputs.events()),
    "customers": lambda inputs: customers.customer_metrics(
        inputs.events(), inputs.as_of
    ),
    "running-customers": lambda inputs: increments.CustomerMetricsTable(
        inputs.warehouse
    ).read(),
    "cohorts": lambda inputs: customers.cohort_retention(inputs.events()),
    "rfm-scores": lambda inputs: customers.quintile_scores(inputs.rfm()),
    "elbow": lambda inputs: activity_clusters.mark_elbow(
        activity_clusters.elbow_curve(inputs.activity(), seed=inputs.seed)
    ),
    "activity-clusters": lambda inputs: inputs.clustered_users(),
    "activity-scatter": lambda inputs: activity_clusters.cluster_scatter(
        inputs.clustered_users()
    ),
    "activity-axes": lambda inputs: activity_clusters.activity_components(
        inputs.activity()
    ),
    "user-sample": lambda inputs: customers.sample_users(
        inputs.events(), seed=inputs.seed
    ),
    "segment-brands": lambda inputs: segment_reports.segment_brand_revenue(
        inputs.table(segmentation.SEGMENTS_TABLE), inputs.events(), inputs.products()
    ),
    "segment-stability": lambda inputs: segment_quality.segment_stability(
        inputs.rfm(), k=inputs.clusters(settings.NUM_SEGMENTS), seed=inputs.seed
    ),
}

_SEED_OPTION = Option(
    "--seed", type=int, default=settings.SEED, help="seed of the k-means starts"
)
_CLUSTERS_OPTION = Option(
    "--clusters", type=int, default=settings.NUM_SEGMENTS, help="number of segments"
)
_MODEL_OPTION = Option("model", help="the folder of the segment model")
_EXPORT_FOLDER_OPTION = Option(
    "folder", help="where to write; an earlier export there is replaced"
)


@command(
    Option("name", choices=list(REPORTS), metavar="name", help="one of: %(choices)s"),
    *PERIOD_OPTIONS,
    AS_OF_OPTION,
    Option(
        "--clusters",
        type=int,
        help="number of clusters, for the reports that form some",
    ),
    _SEED_OPTION,
    TABLE,
    *OUTPUT_OPTIONS,
)
def report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a report on the cleaned event table."""
    output_result(REPORTS[args.name](_ReportInputs(warehouse, args)), warehouse, args)


@command(Option("statement", help="a Spark SQL query"), *OUTPUT_OPTIONS)
def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables."""
    MonthlyTables(warehouse).create_views()
    warehouse.create_views()
    output_result(warehouse.spark.sql(args.statement), warehouse, args)


@command(
    Option("--events", required=True, help="the raw log as a Parquet table"),
    Option("--catalog", required=True, help="the raw catalogue as a Parquet table"),
    *PERIOD_OPTIONS,
    AS_OF_OPTION,
)
def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Publish a cleaned event table and the five standard reports, resuming any incomplete run."""
    counts = publish_reports(
        warehouse.spark,
        args.events,
        args.catalog,
        warehouse.folder,
        period_from_args(args),
        args.as_of,
    )
    counts.show(truncate=False)


@command(AS_OF_OPTION, _CLUSTERS_OPTION, _SEED_OPTION, TABLE, *OUTPUT_OPTIONS)
def segment(warehouse: Warehouse, args: Namespace) -> None:
    """Cluster customers into segments, store the assignments and output a summary."""
    events = warehouse.events(args.table).read()
    summary = segmentation.publish_segments(
        warehouse, events, args.as_of, args.clusters, args.seed
    )
    output_result(summary, warehouse, args)


@command(_MODEL_OPTION, AS_OF_OPTION, _CLUSTERS_OPTION, _SEED_OPTION, TABLE)
def train(warehouse: Warehouse, args: Namespace) -> None:
    """Train and save a segmentation model."""
    events = warehouse.events(args.table).read()
    segmentation.train_segment_model(
        events, args.model, args.as_of, args.clusters, args.seed
    )


@command(_MODEL_OPTION, AS_OF_OPTION, TABLE)
def score(warehouse: Warehouse, args: Namespace) -> None:
    """Score all customers with a saved model and write the customer_scores table."""
    events = warehouse.events(args.table).read()
    segmentation.score_customers(
        events, args.model, args.as_of, warehouse.table("customer_scores")
    )


@command(
    Option("dates", nargs="+", type=date.fromisoformat, help="days like 2023-01-01"),
    TABLE,
)
def snapshot(warehouse: Warehouse, args: Namespace) -> None:
    """Snapshot every customer's recency, frequency and spend as of the start of each given date."""
    features.backfill_rfm_snapshots(
        warehouse, warehouse.events(args.table).read(), args.dates
    )


@command(_EXPORT_FOLDER_OPTION, *PERIOD_OPTIONS, TABLE)
def export_purchases(warehouse: Warehouse, args: Namespace) -> None:
    """Export the purchases in a period as CSV, ordered by event time."""
    period = period_from_args(args)
    period_events = warehouse.events(args.table).read(period_partition_filter(period))
    exports.export_purchases(period_events, args.folder, period)


@command(_EXPORT_FOLDER_OPTION, TABLE)
def export_events(warehouse: Warehouse, args: Namespace) -> None:
    """Export the event table as CSV, partitioned by month."""
    exports.export_by_month(warehouse.events(args.table).read(), args.folder)


COMMANDS = (
    report,
    sql,
    publish,
    segment,
    train,
    score,
    snapshot,
    export_purchases,
    export_events,
)
