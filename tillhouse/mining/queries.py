"""Named data mining queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dataset import Dataset
from tillhouse.mining import identity, places, purchases


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are bought together, with confidence and lift."""
    return purchases.compute_pair_affinity(Dataset(spark, data_dir).sales())


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the co-purchase graph."""
    return purchases.compute_copurchase_rank(Dataset(spark, data_dir).sales())


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of two or more sub-categories that frequently appear in the same order."""
    return purchases.mine_frequent_subcategory_sets(Dataset(spark, data_dir).sales())


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts that are transitively linked by shared phone numbers."""
    return identity.cluster_accounts_by_phone(Dataset(spark, data_dir).staged())


def duplicate_customer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs with the same city and last name and an identical or similar first name."""
    return identity.find_duplicate_candidates(Dataset(spark, data_dir).staged())


def geography_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every location path in the feeds to its canonical place."""
    return places.repair_paths(Dataset(spark, data_dir).staged())
