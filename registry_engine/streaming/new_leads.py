"""A lead feed: establishments meeting fixed lead criteria, appended as they arrive.

Each micro-batch of establishments is filtered, joined with the static
company table and enriched with municipality names, then appended to a
Parquet lead table by Spark's file sink, whose commit log makes every batch
land exactly once.  The company side is filtered and pruned to the lead
columns and persisted for the run, so micro-batches do not rescan the whole
company table; a lost cached block is recomputed from the table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from registry_engine.operators.filters import LeadCriteria, all_of
from registry_engine.plans.leads import (
    COMPANY_COLUMNS,
    LEAD_COLUMNS,
    _lead_rows,
    add_municipality_names,
)


def lead_companies(companies: DataFrame, criteria: LeadCriteria) -> DataFrame:
    """The company rows a lead can join: filtered by the criteria, pruned, persisted."""
    return (companies.where(all_of(criteria.company_predicates())).select(*COMPANY_COLUMNS)
            .persist(StorageLevel.MEMORY_AND_DISK))


def start_lead_feed(establishments: DataFrame, companies: DataFrame, municipios: DataFrame,
                    criteria: LeadCriteria, table_dir: str, checkpoint_dir: str
                    ) -> StreamingQuery:
    """Start appending matching leads (no row cut) to the table at ``table_dir``.

    ``companies`` is the static company side; pass :func:`lead_companies` to
    keep it cached across micro-batches.
    """
    uncut = replace(criteria, limit=None)
    leads = add_municipality_names(_lead_rows(companies, establishments, uncut), municipios,
                                   check_broadcast=True)
    return (leads.select(*LEAD_COLUMNS).writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint_dir)
            .option("path", table_dir)
            .trigger(availableNow=True)
            .start())


def run_lead_feed(establishments: DataFrame, companies: DataFrame, municipios: DataFrame,
                  criteria: LeadCriteria, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process everything that has arrived, then return the lead table."""
    cached = lead_companies(companies, criteria)
    try:
        start_lead_feed(establishments, cached, municipios, criteria, table_dir,
                        checkpoint_dir).awaitTermination()
    finally:
        cached.unpersist()
    return establishments.sparkSession.read.parquet(table_dir)
