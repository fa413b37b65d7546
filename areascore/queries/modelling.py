"""Queries that fit a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areascore.functions.areas import has_level
from areascore.models.area_year_effects import impute_with_fixed_effects
from areascore.models.peers import find_nearest_peers
from areascore.models.principal_weights import compute_principal_weights
from areascore.models.profiles import Profiles, build_theme_profiles
from areascore.models.rank_uncertainty import estimate_rank_intervals
from areascore.operators.selection import (
    with_numeric_area_codes,
    nullify_non_finite_values,
)
from areascore.plans.training import train_clusters, train_gap_fill
from areascore.queries.defaults import load_latest_total_themes, create_scratch_store
from areascore.sources.inputs import Inputs
from areascore.vocabulary import MUNICIPALITY


def peer_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's five nearest neighbours by theme profile."""
    return find_nearest_peers(_load_profiles(spark, data_dir))


def rank_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each municipality's rank interval under alternative theme weights."""
    return estimate_rank_intervals(_load_profiles(spark, data_dir))


def theme_principal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive theme weights from the first principal component of the municipalities' profiles."""
    return compute_principal_weights(_load_profiles(spark, data_dir))


def municipality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the municipalities into five clusters by theme profile."""
    return train_clusters(
        _load_profiles(spark, data_dir), create_scratch_store(spark)
    ).read()


def area_year_effects_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing municipal values using area and year fixed effects."""
    return impute_with_fixed_effects(_load_municipal_cells(spark, data_dir))


def learned_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an imputation model and predict the missing municipal values and a 10% holdout set."""
    return train_gap_fill(
        with_numeric_area_codes(_load_municipal_cells(spark, data_dir)),
        create_scratch_store(spark),
    ).read()


def _load_profiles(spark: SparkSession, data_dir: str) -> Profiles:
    return build_theme_profiles(load_latest_total_themes(Inputs(spark, data_dir)))


def _load_municipal_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_non_finite_values(
        Inputs(spark, data_dir).observations.filter(has_level(MUNICIPALITY))
    )
