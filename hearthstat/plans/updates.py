"""Jobs that apply the delivery feed to stored tables. Updates are idempotent and independent of batch order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, try_divide

from hearthstat.functions.certificates import add_derived_columns, is_new_build
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.sizing import measure
from hearthstat.operators.versions import (
    CHANGE_KIND,
    mark_unchanged,
    get_max_row_per_key,
    get_applicable_changes,
)
from hearthstat.plans import job
from hearthstat.plans.model_table import SHARE_GROUP_KEYS
from hearthstat.schema import (
    CERTIFICATE_SCHEMA,
    DELIVERY_ORDER,
    KEY,
    NEW_BUILD_SHARE,
    YEAR,
)
from hearthstat.session import run_concurrently
from hearthstat.sources.inputs import InputTables
from hearthstat.sources.keyed import KeyedTable
from hearthstat.sources.workspace import StoredTable, Workspace

REGISTER_TABLE = "tables/register"
INITIAL_SHARES_TABLE = "tables/new_build_share_before_feed"
SHARE_CORRECTIONS_TABLE = "tables/new_build_share_corrections"
SHARES_TABLE = "tables/new_build_share"


@job
def upsert_certificates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivery for each key into the stored register, replacing all existing rows for that key.

    The first run in an ``output_dir`` initialises the register from the certificates table. Later runs only merge.
    """
    inputs = InputTables(spark, data_dir)
    feed = inputs.table("certificate_feed")
    with Workspace(spark, output_dir) as workspace:
        register = KeyedTable(workspace, REGISTER_TABLE, KEY)
        if not register.exists():
            register.create(mark_unchanged(inputs.certificates(), feed), gather=False)
        register.put(get_applicable_changes(register.read(), feed, KEY, DELIVERY_ORDER))
    return register.read().select(*CERTIFICATE_SCHEMA, CHANGE_KIND, "delivery_id")


def _entries(certificates: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each certificate's contribution to the counts for its authority and year."""
    counts = lit(1).cast("long").alias("n_cert"), is_new_build().cast("long").alias(
        "n_new"
    )
    return add_derived_columns(certificates, YEAR).select(
        KEY, *extra_columns, *SHARE_GROUP_KEYS, *counts
    )


def _aggregate_shares(entries: DataFrame) -> DataFrame:
    return (
        entries.dropna(subset=list(SHARE_GROUP_KEYS))
        .groupBy(*SHARE_GROUP_KEYS)
        .agg(
            F.sum("n_cert").alias("n_cert"),
            F.sum("n_new").alias("n_new"),
            bool_or("touched").alias("touched"),
        )
        .where(col("n_cert") > 0)
        .select(
            *SHARE_GROUP_KEYS,
            "n_cert",
            "n_new",
            try_divide("n_new", "n_cert").alias(NEW_BUILD_SHARE),
            "touched",
        )
    )


def _get_or_create_initial_shares(
    workspace: Workspace, register: DataFrame
) -> DataFrame:
    initial_shares = _aggregate_shares(register.withColumn("touched", lit(False)))
    return (
        workspace.find_table(INITIAL_SHARES_TABLE)
        or workspace.write_table(INITIAL_SHARES_TABLE, initial_shares)
    ).frame


def _record_corrections(
    workspace: Workspace, register: DataFrame, deliveries: DataFrame
) -> StoredTable:
    """Store the latest entry per delivered key, plus retractions: null-key rows that negate the replaced counts.

    Both are stored in one table so that they are updated atomically.
    """
    stored = workspace.find_table(SHARE_CORRECTIONS_TABLE)
    previous = stored.frame if stored else deliveries.limit(0)
    previous_entries = previous.where(col(KEY).isNotNull())
    previous_retractions = previous.where(col(KEY).isNull())
    latest_entries = get_max_row_per_key(
        previous_entries.unionByName(deliveries), KEY, DELIVERY_ORDER
    )
    if (
        stored
        and latest_entries.join(
            previous_entries, [KEY, *DELIVERY_ORDER], "anti"
        ).isEmpty()
    ):
        return stored

    new_keys = measure(
        deliveries.select(KEY).distinct().join(previous_entries, KEY, "anti")
    )
    retractions = (
        join_lookup(register, new_keys, [KEY], "semi")
        .groupBy(*SHARE_GROUP_KEYS)
        .agg((-F.sum("n_cert")).alias("n_cert"), (-F.sum("n_new")).alias("n_new"))
    )
    corrections = latest_entries.unionByName(previous_retractions).unionByName(
        retractions, allowMissingColumns=True
    )
    return workspace.write_table(SHARE_CORRECTIONS_TABLE, corrections)


@job
def refresh_new_build_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the new-build share per authority and year with corrections and late certificates.

    The full register is aggregated once. After that, a feed only retracts the rows it replaces and adds its own.
    """
    inputs = InputTables(spark, data_dir)
    register = _entries(inputs.certificates())
    deliveries = _entries(inputs.table("certificate_feed"), *DELIVERY_ORDER)
    with Workspace(spark, output_dir) as workspace:
        initial_shares, corrections = run_concurrently(
            spark,
            lambda: _get_or_create_initial_shares(workspace, register),
            lambda: _record_corrections(workspace, register, deliveries),
        )
        shares, source = workspace.find_table(SHARES_TABLE), workspace.relative(
            corrections.path
        )
        if shares is None or shares.facts["source"] != source:
            deltas = corrections.frame.withColumn("touched", lit(True))
            updated_shares = _aggregate_shares(
                initial_shares.unionByName(deltas, allowMissingColumns=True)
            )
            shares = workspace.write_table(
                SHARES_TABLE, updated_shares, source=lit(source)
            )
    return shares.frame
