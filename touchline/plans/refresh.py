"""The interactive run: one date range in, both stored lead tables updated.

The range is widened to whole buckets, leads are built and enriched from the
touches in that range only (CRM and side files in full), the enriched batch
is checkpointed once, and both tables are upserted from it: the base table
with the 18 lead columns, the enriched table keeping stored customer type
and package once set.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.merge import conform
from touchline.plans.inputs import LeadInputs
from touchline.plans.leads import build_enriched_leads, ranged_inputs
from touchline.plans.publish import PublishResult, publish, publish_enriched
from touchline.schema import ENRICHED_COLUMNS, LEAD_SCHEMA
from touchline.sources.warehouse import LeadTable


@dataclass
class RefreshResult:
    leads: DataFrame
    base_report: PublishResult
    enriched_report: PublishResult


def refresh_leads_for_range(spark: SparkSession, inputs: LeadInputs, start: dt.date | str, end: dt.date | str,
                            base_table: LeadTable, enriched_table: LeadTable) -> RefreshResult:
    """Build, enrich and publish the leads of ``[start, end]`` widened to whole buckets.

    A start after the end is rejected before anything runs. The enriched
    batch is checkpointed to the cluster's checkpoint folder so both upserts
    and the returned frame read the same rows without recomputing them.
    """
    enriched = build_enriched_leads(ranged_inputs(inputs, start, end)).select(*ENRICHED_COLUMNS)
    enriched = enriched.checkpoint(eager=True)
    base_report = publish(spark, conform(enriched, LEAD_SCHEMA), base_table)
    enriched_report = publish_enriched(spark, enriched, enriched_table)
    return RefreshResult(enriched, base_report, enriched_report)
