"""Seeded samples, permutations, batches and splits of the manifest and the entity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.operators import sampling
from fuzzframe.operators.manifest import class_manifest
from fuzzframe.plans.workspace import Workspace
from fuzzframe.schema import CLASSES, LABEL

SEED = 42


def _entity_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keys of the entity table, which has one row per manifest file."""
    return Workspace(spark, base_dir).table("patient_files").select("file_path")


def balanced_entity_sample(spark: SparkSession, base_dir: str, k: int = 225, seed: int = SEED) -> DataFrame:
    """Exactly k manifest files per class folder, drawn by seeded hash; fails when a class is smaller."""
    manifest = class_manifest(Workspace(spark, base_dir).table("patient_files"))
    return sampling.balanced_sample(manifest, "class_name", k, seed, classes=CLASSES).select("file_path", "patient_id", "class_name")


def shuffled_positions(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """A seeded permutation of 0..n-1 over the entity rows."""
    ent = _entity_keys(spark, base_dir)
    return sampling.shuffled_positions(ent, "file_path", seed).select("file_path", "position")


def epoch_batches(spark: SparkSession, base_dir: str, epochs: int = 100, batch_size: int = 32,
                  seed: int = SEED) -> DataFrame:
    """Entity rows dealt into batches of 32, reshuffled in each of 100 epochs."""
    ent = _entity_keys(spark, base_dir)
    out = sampling.epoch_batches(ent, "file_path", seed, epochs, batch_size)
    return out.select(F.col("epoch").cast("int").alias("epoch"), "file_path", "position", "batch")


def stratified_split(spark: SparkSession, base_dir: str, share: float = 0.2, seed: int = SEED) -> DataFrame:
    """80/20 train/test split of labelled entities that keeps the class shares."""
    ent = Workspace(spark, base_dir).entity_columns(["file_path", LABEL]).where(F.col(LABEL).isNotNull())
    return sampling.stratified_split(ent, LABEL, "file_path", share, seed).select("file_path", LABEL, "is_test")


def random_split(spark: SparkSession, base_dir: str, share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Unstratified split with exactly ceil(0.2 n) test rows."""
    ent = _entity_keys(spark, base_dir)
    return sampling.random_split(ent, "file_path", share, seed).select("file_path", "is_test")
