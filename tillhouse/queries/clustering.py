"""Customer clustering queries. They have no SQL equivalent, so they are tested against NumPy."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import activity_clusters, customers, segment_quality, segments
from tillhouse.operators.cleaning import compact_event_log
from tillhouse.plans import segmentation
from tillhouse.queries.inputs import ShopDataset, new_warehouse
from tillhouse.settings import NEXT_AS_OF


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost of all users' activity for 2 to 10 clusters.

    Each cost is the lowest of ten initialisations. Where the curve flattens, additional clusters
    give diminishing returns.
    """
    return activity_clusters.elbow_curve(ShopDataset(spark, data_dir).activity())


def suggest_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the number of activity clusters at the elbow point of the cost curve."""
    return activity_clusters.suggest_cluster_count(
        ShopDataset(spark, data_dir).activity()
    )


def cluster_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all users to six activity clusters, with two principal components per user.

    Clusters are numbered in ascending order of activity. The components are a 2D projection of the
    three features.
    """
    return activity_clusters.cluster_activity(ShopDataset(spark, data_dir).activity())


def activity_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the clustered users to reduce the number of points in the scatter plots.

    Each point represents the ``users`` of one cluster in one cell of a 100 by 100 grid, so every
    user is counted.
    """
    return activity_clusters.cluster_scatter(cluster_user_activity(spark, data_dir))


def activity_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first two principal components of the standardised activity features.

    The loadings describe the axes of the cluster plot, and the explained variance ratios show how
    much of the variance it captures.
    """
    return activity_clusters.activity_components(
        ShopDataset(spark, data_dir).activity()
    )


def sample_users_for_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, uniform sample of 1,000 users with their activity features.

    Every user is equally likely to be selected, regardless of id or activity, so exploratory
    analysis is unbiased.
    """
    return customers.sample_users(ShopDataset(spark, data_dir).log())


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four RFM (recency, frequency, monetary) segments and label every customer.

    Clusters are numbered by ascending recency and labelled from gold to inactive by loyalty.
    """
    return segments.segment_customers(
        compact_event_log(ShopDataset(spark, data_dir).log())
    )


def segment_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist the four segments, and report each one's size, loyalty score and medians.

    The summary is computed from the stored assignments, so the two are always consistent.
    """
    events = compact_event_log(ShopDataset(spark, data_dir).log())
    return segmentation.publish_segments(new_warehouse(spark), events)


def refine_rfm_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the existing centroids on the current customers.

    Unlike fitting from scratch, this preserves cluster ids, so labels and campaigns can carry over.
    """
    return segments.refine_centres(ShopDataset(spark, data_dir).rfm())


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the segment model, then load it to score the customers a month later.

    Scoring uses only the saved scaler and centroids, as a separate scheduled job would.
    """
    dataset = ShopDataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    model_dir = warehouse.path("segment_model")
    scores_table = warehouse.table("customer_scores")
    segmentation.train_segment_model(compact_event_log(dataset.log()), model_dir)
    scoring_events = compact_event_log(dataset.log_with_delivery())
    segmentation.score_customers(scoring_events, model_dir, NEXT_AS_OF, scores_table)
    return scores_table.read()


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many customers keep their segment over ten refits on bootstrap samples.

    A segment that retains few of its customers is an artefact of a single fit and should not be
    used for a campaign.
    """
    return segment_quality.segment_stability(ShopDataset(spark, data_dir).rfm())
