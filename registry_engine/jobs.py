"""Every job of the engine as a function of ``(spark, data_dir)``.

``data_dir`` is a snapshot folder holding one Parquet table per registry
table (``empresas.parquet``, ``estabelecimentos.parquet``, ...), plus the raw
``archives`` and the download site's ``index_pages``.  Each function returns
a lazy DataFrame; jobs that must write (ingest, exports, reduced tables,
streams) write below the session's shared checkpoint folder and return the
written result read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_engine.operators import dimensions, graph, quality, summaries
from registry_engine.operators.filters import LeadCriteria, SearchCriteria
from registry_engine.operators.ranking import commonest_values
from registry_engine.plans import (breakdowns, counts, dashboard, dossiers, ingest, mailing, market, ownership,
                                   profile, refresh, stock, survival)
from registry_engine.plans import leads as lead_plans
from registry_engine.plans import search as search_plans
from registry_engine.schemas import CODE_TABLES, LARGE_TABLES, REGISTRY_TABLES
from registry_engine.session import fresh_dir, read_table, shared_dir, table_path
from registry_engine.sources import archives as archives_src
from registry_engine.sources import exports
from registry_engine.sources import links as links_src
from registry_engine.sources import report
from registry_engine.streaming import archive_ingest, new_leads, state_counts
from registry_engine.streaming import sources as stream_sources


class Snapshot:
    """Lazy access to the tables of one snapshot folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return read_table(self.spark, self.data_dir, table)


# Lead-list parameters: the three commonest activities, three states, two sizes.
LEAD_STATES = ("SP", "RJ", "MG")
LEAD_SIZES = ("01", "03")
LEAD_ACTIVITY_COUNT = 3


def lead_activities(snap: Snapshot) -> tuple[str, ...]:
    """The commonest primary activities, the lead tool's default choice."""
    return tuple(commonest_values(snap.estabelecimentos, "cnae_fiscal_principal",
                                  LEAD_ACTIVITY_COUNT))


def default_lead_criteria(snap: Snapshot, **changes) -> LeadCriteria:
    """The lead form's defaults (commonest activities, SP/RJ/MG, sizes 01 and 03, active,
    5,000 rows), with ``changes`` applied."""
    base = dict(activities=lead_activities(snap), states=LEAD_STATES, sizes=LEAD_SIZES,
                active_only=True, limit=5000)
    base.update(changes)
    return LeadCriteria(**base)


def lead_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead list for the commonest activities in SP, RJ and MG, sizes 01 and 03, active."""
    snap = Snapshot(spark, data_dir)
    return lead_plans.lead_list(snap.empresas, snap.estabelecimentos, snap.municipios,
                                default_lead_criteria(snap))


def search_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search: legal name 'ltda', states SP and MG, active, capital at least 5,000."""
    snap = Snapshot(spark, data_dir)
    criteria = SearchCriteria(legal_name="ltda", states=("SP", "MG"), status="02",
                              min_capital=5000, limit=1000)
    return search_plans.search_companies(snap.empresas, snap.estabelecimentos, criteria)


def search_trade_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search by trade name 'café' alone, up to 10,000 rows."""
    snap = Snapshot(spark, data_dir)
    criteria = SearchCriteria(trade_name="café", limit=10_000)
    return search_plans.search_companies(snap.empresas, snap.estabelecimentos, criteria)


def _lead_rows_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = Snapshot(spark, data_dir)
    return lead_plans.lead_list_with_keys(snap.empresas, snap.estabelecimentos,
                                          snap.municipios, default_lead_criteria(snap))


def lead_list_contactable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads in SP's busiest municipality with capital of 1,000 or more, e-mail and phone."""
    snap = Snapshot(spark, data_dir)
    busiest = tuple(commonest_values(snap.estabelecimentos, "municipio", 1))
    criteria = default_lead_criteria(
        snap, states=("SP",), municipalities=busiest, min_capital=1000,
        require_email=True, require_phone=True, limit=50_000)
    return lead_plans.lead_list(snap.empresas, snap.estabelecimentos, snap.municipios, criteria)


def lead_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first fifty leads of the default lead list."""
    return lead_plans.lead_preview(_lead_rows_with_keys(spark, data_dir), 50)


def lead_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, e-mail and phone coverage and states of the default lead list."""
    return lead_plans.lead_summary(lead_list(spark, data_dir))


def lead_state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads of the default lead list per state."""
    return lead_plans.lead_distribution(lead_list(spark, data_dir), "uf", "uf")


def lead_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads of the default lead list per size band."""
    return lead_plans.lead_distribution(lead_list(spark, data_dir), "porte_empresa", "porte")


# Dashboard ------------------------------------------------------------------

def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows, establishment rows and active establishment rows."""
    snap = Snapshot(spark, data_dir)
    return dashboard.dashboard_totals(snap.empresas, snap.estabelecimentos)


def establishments_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment rows per state (null and empty states left out), any status."""
    return dashboard.establishments_by_state(Snapshot(spark, data_dir).estabelecimentos)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with most establishments, ties by state."""
    return dashboard.top_states(Snapshot(spark, data_dir).estabelecimentos)


def establishments_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment rows per primary-activity description; unknown codes drop out."""
    snap = Snapshot(spark, data_dir)
    return dashboard.establishments_by_activity(snap.estabelecimentos, snap.cnaes)


def top_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten activity descriptions with most establishments, ties by description."""
    snap = Snapshot(spark, data_dir)
    return dashboard.top_activities(snap.estabelecimentos, snap.cnaes)


def openings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments per valid opening year from 2000 on."""
    return dashboard.openings_by_year(Snapshot(spark, data_dir).estabelecimentos)


def openings_by_year_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid openings from 2000 on per year and state."""
    return dashboard.openings_by_year_and_state(Snapshot(spark, data_dir).estabelecimentos)


def closures_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed establishments (status 08) per year of their status date."""
    return dashboard.closures_by_year(Snapshot(spark, data_dir).estabelecimentos)


# Breakdowns -----------------------------------------------------------------

def establishments_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment rows per stored municipality code, with the municipality name."""
    snap = Snapshot(spark, data_dir)
    return breakdowns.establishments_by_municipality(snap.estabelecimentos, snap.municipios)


def establishments_by_state_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment rows per state and registration status."""
    return breakdowns.establishments_by_state_and_status(
        Snapshot(spark, data_dir).estabelecimentos)


def establishments_by_activity_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment rows per primary-activity code, unknown codes kept, with descriptions."""
    snap = Snapshot(spark, data_dir)
    return breakdowns.establishments_by_activity_code(snap.estabelecimentos, snap.cnaes)


def active_by_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active company-establishment rows per company size band."""
    snap = Snapshot(spark, data_dir)
    return breakdowns.active_by_size_band(snap.empresas, snap.estabelecimentos)


def status_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment rows per status and status reason, with the reason's description."""
    snap = Snapshot(spark, data_dir)
    return breakdowns.status_reasons(snap.estabelecimentos, snap.motivos)


def foreign_establishments_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments abroad per country code, with the country's name."""
    snap = Snapshot(spark, data_dir)
    return breakdowns.foreign_establishments_by_country(snap.estabelecimentos, snap.paises)


def companies_by_legal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct company rows per legal form, with the form's description."""
    snap = Snapshot(spark, data_dir)
    return breakdowns.companies_by_legal_form(snap.empresas, snap.naturezas)


def partner_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner rows per partner role, with the role's description."""
    snap = Snapshot(spark, data_dir)
    return breakdowns.partner_roles(snap.socios, snap.qualificacoes)


def partners_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners per company, split into legal entities, persons and foreigners."""
    return breakdowns.partners_per_company(Snapshot(spark, data_dir).socios)


def secondary_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments listing each secondary activity code (once per row)."""
    snap = Snapshot(spark, data_dir)
    return breakdowns.secondary_activity_counts(snap.estabelecimentos, snap.cnaes)


def simples_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies in the simplified and micro-entrepreneur regimes per head-office state."""
    snap = Snapshot(spark, data_dir)
    return breakdowns.simples_by_state(snap.estabelecimentos, snap.simples)


def largest_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred company roots with most establishments, with name and active count."""
    snap = Snapshot(spark, data_dir)
    return breakdowns.largest_networks(snap.empresas, snap.estabelecimentos, 100)


def capital_by_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company count, parsable-capital count, total and mean capital per size band."""
    return summaries.capital_by_size_band(Snapshot(spark, data_dir).empresas)


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of parsable capital per size band."""
    return summaries.capital_quantiles(Snapshot(spark, data_dir).empresas)


def approx_distinct_companies_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct company roots per state."""
    return summaries.approx_distinct_companies_by_state(Snapshot(spark, data_dir).estabelecimentos)


def approx_activity_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary activities holding at least one percent of establishments, with shares."""
    return summaries.activity_heavy_hitters(Snapshot(spark, data_dir).estabelecimentos)


# Choice lists ---------------------------------------------------------------

def activity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity choice list: ``code - description`` labels."""
    return dimensions.activity_labels(Snapshot(spark, data_dir).cnaes)


def municipality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The municipality choice list with trimmed codes and labels."""
    return dimensions.municipality_labels(Snapshot(spark, data_dir).municipios)


# Data quality ---------------------------------------------------------------

def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and surplus copies of the four large tables."""
    snap = Snapshot(spark, data_dir)
    return quality.duplicate_rows({t: getattr(snap, t) for t in LARGE_TABLES})


def conflicting_establishment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment IDs carried by two or more different rows."""
    return quality.conflicting_versions(Snapshot(spark, data_dir).estabelecimentos)


def invalid_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment IDs whose check digits disagree with the modulus-11 rule."""
    return quality.invalid_check_digits(Snapshot(spark, data_dir).estabelecimentos)


def orphan_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment IDs whose company root is in no company row."""
    snap = Snapshot(spark, data_dir)
    return quality.orphan_establishments(snap.empresas, snap.estabelecimentos)


def companies_without_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company roots that no establishment carries."""
    snap = Snapshot(spark, data_dir)
    return quality.companies_without_establishments(snap.empresas, snap.estabelecimentos)


def unknown_activity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-activity codes missing from the activity table, with their row counts."""
    snap = Snapshot(spark, data_dir)
    return quality.unknown_codes(snap.estabelecimentos, "cnae_fiscal_principal", snap.cnaes)


def unknown_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality codes missing from the municipality table, with their row counts."""
    snap = Snapshot(spark, data_dir)
    return quality.unknown_codes(snap.estabelecimentos, "municipio", snap.municipios,
                                 trim_codes=True)


def capital_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored capital texts that are not plain numbers, with their row counts."""
    return quality.capital_parse_failures(Snapshot(spark, data_dir).empresas)


def unparsable_opening_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored opening dates that are not valid dates, with their row counts."""
    return quality.unparsable_opening_dates(Snapshot(spark, data_dir).estabelecimentos)


def latest_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one current row per establishment ID and return the written table."""
    reduced = quality.latest_versions(Snapshot(spark, data_dir).estabelecimentos)
    return profile.write_table(reduced, fresh_dir(spark, "latest_establishments"))


def company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched establishment profile and return the written table."""
    snap = Snapshot(spark, data_dir)
    enriched = profile.company_profile(snap.empresas, snap.estabelecimentos, snap.cnaes,
                                       snap.municipios, snap.naturezas, snap.motivos,
                                       snap.paises)
    return profile.write_table(enriched, fresh_dir(spark, "company_profile"))


def corporate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies linked through company partners, grouped into connected components."""
    shared_dir(spark)
    snap = Snapshot(spark, data_dir)
    return graph.corporate_groups(snap.empresas, snap.socios)


# Archives and ingest ----------------------------------------------------------

def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of every archive, and every unreadable archive with its error."""
    return archives_src.unpack_archives(Snapshot(spark, data_dir).archives)


def route_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable archive member with the layout its file name routes it to."""
    return archives_src.route_members(Snapshot(spark, data_dir).archives)


def _parse_layout(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    records = archives_src.parsed_records(Snapshot(spark, data_dir).archives, (table,))
    return archives_src.layout_rows(records, table)


def parse_empresas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company records of all archives, as text columns in layout order."""
    return _parse_layout(spark, data_dir, "empresas")


def parse_estabelecimentos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The establishment records of all archives, as text columns in layout order."""
    return _parse_layout(spark, data_dir, "estabelecimentos")


def parse_socios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner records of all archives, as text columns in layout order."""
    return _parse_layout(spark, data_dir, "socios")


def parse_simples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tax-regime records of all archives, as text columns in layout order."""
    return _parse_layout(spark, data_dir, "simples")


def parse_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of the six code layouts as ``(table_name, codigo, descricao)``."""
    records = archives_src.parsed_records(Snapshot(spark, data_dir).archives, CODE_TABLES)
    return archives_src.code_table_rows(records)


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the over-long records of all archives apart and return them."""
    return ingest.quarantine_malformed(Snapshot(spark, data_dir).archives,
                                       fresh_dir(spark, "malformed_lines"))


def ingest_snapshot(spark: SparkSession, data_dir: str,
                    output_dir: str | None = None) -> DataFrame:
    """Load the snapshot's archives into ten fresh tables and return the load report."""
    return ingest.ingest_snapshot(Snapshot(spark, data_dir).archives,
                                  output_dir or fresh_dir(spark, "ingest_snapshot"))


def ingest_folder(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load a folder of downloaded ``.zip`` archives, read by path, into ten tables."""
    return ingest.ingest_folder(spark, data_dir, output_dir or fresh_dir(spark, "ingest_folder"))


def ingest_extracted(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load a folder of extracted registry files into ten tables, with an account of every file."""
    return ingest.ingest_extracted(spark, data_dir, output_dir or fresh_dir(spark, "ingest_extracted"))


# Download site --------------------------------------------------------------

def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor's ``href`` on the download site's index pages, repeats kept."""
    return links_src.page_links(Snapshot(spark, data_dir).index_pages)


def file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index-page links that can name files, resolved against their page address."""
    return links_src.file_links(Snapshot(spark, data_dir).index_pages)


def fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked archive files not yet held, judged by file name."""
    snap = Snapshot(spark, data_dir)
    return links_src.fetch_manifest(snap.index_pages, snap.archives)


# Exports --------------------------------------------------------------------

def export_csv(spark: SparkSession, data_dir: str,
               output_dir: str | None = None) -> DataFrame:
    """Write the default lead list as ``;``-separated text; return rows and header."""
    return exports.export_csv(lead_list(spark, data_dir), output_dir or fresh_dir(spark, "export_csv"))


def export_xlsx(spark: SparkSession, data_dir: str,
                output_dir: str | None = None) -> DataFrame:
    """Write the default lead list as workbooks; return each workbook's rows."""
    return exports.export_xlsx(lead_list(spark, data_dir), output_dir or fresh_dir(spark, "export_xlsx"))


# Streams --------------------------------------------------------------------
# A stream given the same ``output_dir`` again goes on where it stopped.

def streaming_state_counts(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Count establishments per state from a stream of the snapshot's establishment files."""
    run = output_dir or fresh_dir(spark, "streaming_state_counts")
    stream = stream_sources.table_stream(spark, data_dir, "estabelecimentos")
    return state_counts.run_state_counts(stream, os.path.join(run, "result"),
                                         os.path.join(run, "checkpoint"))


def streaming_new_leads(spark: SparkSession, data_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Feed the default lead criteria's leads, without a cut, from an establishment stream."""
    snap = Snapshot(spark, data_dir)
    run = output_dir or fresh_dir(spark, "streaming_new_leads")
    stream = stream_sources.table_stream(spark, data_dir, "estabelecimentos")
    return new_leads.run_lead_feed(stream, snap.empresas, snap.municipios,
                                   default_lead_criteria(snap), os.path.join(run, "leads"),
                                   os.path.join(run, "checkpoint"))


def streaming_ingest(spark: SparkSession, data_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Load the snapshot's archives as a stream of arriving files; return the load report."""
    run = output_dir or fresh_dir(spark, "streaming_ingest")
    stream = stream_sources.table_stream(spark, data_dir, "archives",
                                         schema=stream_sources.ARCHIVE_SCHEMA)
    return archive_ingest.run_archive_ingest(stream, os.path.join(run, "tables"),
                                             os.path.join(run, "checkpoint"))


def table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stored MiB of the ten registry tables of the snapshot."""
    return report.table_report(spark, {t: table_path(data_dir, t) for t in REGISTRY_TABLES})


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's totals and per-state counts, reading the establishments once."""
    snap = Snapshot(spark, data_dir)
    return dashboard.dashboard_summary(snap.empresas, snap.estabelecimentos)


def search_by_activity_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search: the three commonest activities, size band 03, active, up to 1,000 rows."""
    snap = Snapshot(spark, data_dir)
    criteria = SearchCriteria(activities=lead_activities(snap), size="03", status="02",
                              limit=1000)
    return search_plans.search_companies(snap.empresas, snap.estabelecimentos, criteria)


def lead_list_by_municipality_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default lead list restricted to municipalities chosen by their choice-list labels.

    The labels of the two busiest municipality codes are chosen, as a user
    picks them in the form, and turned back into codes through the label list.
    """
    snap = Snapshot(spark, data_dir)
    labels = dimensions.municipality_labels(snap.municipios)
    busiest = commonest_values(snap.estabelecimentos, "municipio", 2)
    chosen = [r.label for r in labels.where(F.col("codigo").isin(busiest)).select("label").collect()]
    codes = tuple(r.codigo for r in dimensions.label_to_code_map(labels)
                  .where(F.col("label").isin(chosen)).select("codigo").distinct().collect())
    criteria = default_lead_criteria(snap, municipalities=codes)
    return lead_plans.lead_list(snap.empresas, snap.estabelecimentos, snap.municipios, criteria)


def snapshot_dashboard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the archives into ten tables and give the whole dashboard from those tables."""
    out = output_dir or fresh_dir(spark, "snapshot_dashboard")
    ingest.ingest_snapshot(Snapshot(spark, data_dir).archives, out)
    loaded = Snapshot(spark, out)
    return dashboard.dashboard_figures(loaded.empresas, loaded.estabelecimentos, loaded.cnaes)


def update_registry(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the archives as a batch and write the stored tables brought up to date with it."""
    out = output_dir or fresh_dir(spark, "update_registry")
    batch = fresh_dir(spark, "update_batch")
    ingest.ingest_snapshot(Snapshot(spark, data_dir).archives, batch)
    stored, new = ({t: read_table(spark, folder, t) for t in REGISTRY_TABLES} for folder in (data_dir, batch))
    return refresh.update_registry(stored, new, out)


def dashboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard figure before and after the archives' batch updates the stored tables."""
    snap, folder = Snapshot(spark, data_dir), fresh_dir(spark, "dashboard_changes")
    ingest.ingest_snapshot(snap.archives, folder)
    batch = Snapshot(spark, folder)
    before = counts.dashboard_counts(snap.empresas, snap.estabelecimentos)
    removed = counts.dashboard_counts(*[refresh.replaced_rows(
        getattr(snap, t), getattr(batch, t), refresh.table_key(t)) for t in ("empresas", "estabelecimentos")])
    after = counts.updated_counts(before, removed, counts.dashboard_counts(batch.empresas, batch.estabelecimentos))
    renamed = refresh.replace_by_key(snap.cnaes, batch.cnaes, refresh.table_key("cnaes"))
    return counts.compared_counts(counts.named_counts(before, snap.cnaes), counts.named_counts(after, renamed))


def company_dossiers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one document per company with its tax options, establishments and partners."""
    snap = Snapshot(spark, data_dir)
    documents = dossiers.company_dossiers(snap.empresas, snap.estabelecimentos, snap.socios, snap.simples,
                                          snap.municipios, snap.qualificacoes)
    return profile.write_table(documents, output_dir or fresh_dir(spark, "company_dossiers"))


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people behind each company, directly or through partner companies."""
    return ownership.ultimate_owners(Snapshot(spark, data_dir).socios, fresh_dir(spark, "ultimate_owners"))


def mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable e-mail address of active establishments once."""
    snap = Snapshot(spark, data_dir)
    return mailing.mailing_list(snap.empresas, snap.estabelecimentos)


def business_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each year's new establishments still open after later years."""
    return survival.business_survival(Snapshot(spark, data_dir).estabelecimentos)


def market_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many leads, and contactable ones, each choice of activity, state and size band would give."""
    snap = Snapshot(spark, data_dir)
    return market.market_sizes(snap.empresas, snap.estabelecimentos)


def open_establishments_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's openings, closures and stock of open establishments, month by month."""
    return stock.open_establishments_by_month(Snapshot(spark, data_dir).estabelecimentos)
