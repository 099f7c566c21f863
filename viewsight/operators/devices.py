"""Contracts that belong together because they use the same set-top boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsight.functions.validation import is_missing_text
from viewsight.operators.components import connected_components
from viewsight.session import materialize
from viewsight.spec import DEFAULT_USAGE, UsageSpec


def linked_contracts(records: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Groups of contracts linked by a common `Mac`, directly or through others.

    One row per contract of a group: `group_id` (the group's first contract in byte order), `contracts` and
    `devices` (how many the group has). A box links each of its contracts to the first of them, so a box
    with thousands of contracts gives as many links, not pairs. Contracts that share no box do not appear.
    """
    used = records.filter(~is_missing_text("Mac", spec)).select("Contract", "Mac").distinct()
    used = materialize(used, "contract-devices")
    shared = used.groupBy("Mac").agg(F.min("Contract").alias("first"), F.max("Contract").alias("last")).filter("first < last")
    links = used.join(shared, "Mac").select(F.col("Contract").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links).select(F.col("node").alias("Contract"), F.col("component").alias("group_id"))
    devices = used.join(groups, "Contract").groupBy("group_id").agg(F.countDistinct("Mac").alias("devices"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("contracts")).join(devices, "group_id")
    return groups.join(sizes, "group_id").select("Contract", "group_id", "contracts", "devices")
