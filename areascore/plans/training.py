"""Jobs that train a model and publish it along with its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from areascore.distributed.scratch import scratch_scope
from areascore.models.clusters import cluster_profiles
from areascore.models.learned_fill import fit_and_impute
from areascore.models.profiles import Profiles
from areascore.sources.published import PublishedTable, Store
from areascore.vocabulary import DEFAULT_RULES, Rules


def train_clusters(
    profiles: Profiles, store: Store, num_clusters: int = 5
) -> PublishedTable:
    """Publish the cluster centroids as ``cluster_means``, then publish and return ``municipality_clusters``."""
    assignments, centroids = cluster_profiles(profiles, num_clusters)
    store.table("cluster_means").replace(centroids)
    return store.table("municipality_clusters").replace(assignments)


@scratch_scope()
def train_gap_fill(
    cells: DataFrame, store: Store, rules: Rules = DEFAULT_RULES
) -> PublishedTable:
    """Publish ``gap_fill_model`` and its holdout ``gap_fill_errors``, then publish and return ``gap_fill_estimates``."""
    fit_result = fit_and_impute(cells, rules)
    store.table("gap_fill_model").replace(fit_result.model)
    store.table("gap_fill_errors").replace(fit_result.errors)
    return store.table("gap_fill_estimates").replace(fit_result.estimates)
