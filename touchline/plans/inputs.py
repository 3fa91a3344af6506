"""The tables a lead run reads, loaded from one folder of Parquet tables."""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schema import LEAD_SCHEMA, ENRICHED_SCHEMA
from touchline.sources.traffic import read_campaign_pages, read_traffic_rows
from touchline.sources.uploads import CUSTOMER_TYPE_FILE, PACKAGE_FILE, crm_rows, side_rows

# Campaign names that mean "no campaign" in every report, whatever else a business lists.
GENERIC_PLACEHOLDERS: tuple[str, ...] = ("(not set)", "(direct)", "(organic)", "(referral)")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


class LeadInputs:
    """Landed reports and uploads of one run, as DataFrames.

    Tables are given directly or as zero-argument loaders; a loader runs on
    first use, so a job that never reads a side file pays nothing for it.
    """

    TABLES = ("traffic", "pages", "crm", "placeholders", "customer_types", "package_bookings")

    def __init__(self, traffic=None, pages=None, crm=None, placeholders=None, customer_types=None,
                 package_bookings=None, loaders: dict | None = None):
        self._frames = {"traffic": traffic, "pages": pages, "crm": crm, "placeholders": placeholders,
                        "customer_types": customer_types, "package_bookings": package_bookings}
        self._loaders = dict(loaders or {})

    def _get(self, name: str) -> DataFrame | None:
        if self._frames.get(name) is None and name in self._loaders:
            self._frames[name] = self._loaders.pop(name)()
        return self._frames.get(name)

    def replace(self, **frames) -> "LeadInputs":
        """A copy with some tables swapped; the others keep their frames or loaders."""
        out = LeadInputs(loaders=dict(self._loaders))
        out._frames = {**self._frames, **frames}
        for name in frames:
            out._loaders.pop(name, None)
        return out

    traffic = property(lambda self: self._get("traffic"))
    pages = property(lambda self: self._get("pages"))
    crm = property(lambda self: self._get("crm"))
    placeholders = property(lambda self: self._get("placeholders"))
    customer_types = property(lambda self: self._get("customer_types"))
    package_bookings = property(lambda self: self._get("package_bookings"))


def placeholder_names(spark: SparkSession, listed: DataFrame | None) -> DataFrame:
    """The generic placeholder names plus every listed ``campaign_name``, as one column ``campaign_name``."""
    generic = spark.range(1).select(
        F.explode(F.array(*[F.lit(n) for n in GENERIC_PLACEHOLDERS])).alias("campaign_name"))
    if listed is None:
        return generic
    return generic.unionByName(listed.select(F.col("campaign_name").cast("string")))


def load_inputs(spark: SparkSession, folder: str) -> LeadInputs:
    """Read a folder holding ``traffic_rows``, ``campaign_id_pages``, ``crm_opportunities``,
    ``placeholder_campaigns``, ``customer_types`` and ``package_bookings`` Parquet tables (on first use)."""
    def raw(name: str) -> DataFrame:
        return spark.read.parquet(table_path(folder, name))
    return LeadInputs(loaders={
        "traffic": lambda: read_traffic_rows(spark, table_path(folder, "traffic_rows")),
        "pages": lambda: read_campaign_pages(spark, table_path(folder, "campaign_id_pages")),
        "crm": lambda: crm_rows(raw("crm_opportunities")),
        "placeholders": lambda: placeholder_names(spark, raw("placeholder_campaigns")),
        "customer_types": lambda: side_rows(raw("customer_types"), CUSTOMER_TYPE_FILE),
        "package_bookings": lambda: side_rows(raw("package_bookings"), PACKAGE_FILE),
    })


def read_stored(spark: SparkSession, folder: str, name: str, enriched: bool = False) -> DataFrame:
    """A stored lead table kept as a Parquet file or folder, under its fixed schema."""
    schema = ENRICHED_SCHEMA if enriched else LEAD_SCHEMA
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())
