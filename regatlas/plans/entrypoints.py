"""Runnable jobs over a folder of input tables: ``job(spark, data_dir) -> DataFrame``.

Each job reads the registry export and state tables from ``data_dir`` (one
Parquet file per table, or ``table:<database>`` for tables of the catalog),
computes its result with the operators, writes the
tables it owns to the warehouse (see :func:`store_for`) and returns its result.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regatlas.operators import addresses as addr
from regatlas.operators import geocoding as geo
from regatlas.operators import approx, entities, geo_checks, history, locations, marts, ml, place_search, profiles, trends
from regatlas.plans import backlog, pipeline
from regatlas.sources import registry
from regatlas.sources.tables import TableStore
from regatlas.session import warehouse_root


def store_for(spark: SparkSession, data_dir: str, area: str = "tables") -> TableStore:
    """The warehouse area that holds tables derived from ``data_dir``."""
    clean = data_dir.rstrip("/")
    label = re.sub(r"[^A-Za-z0-9._-]", "_", clean.rsplit("/", 1)[-1]) or "root"
    digest = hashlib.sha1(clean.encode()).hexdigest()[:10]
    return TableStore(spark, f"{warehouse_root(spark)}/{area}/{label}-{digest}")


def _reg(spark, data_dir):
    return registry.load_registrations(spark, data_dir)


def _publish(spark, data_dir, name, df) -> DataFrame:
    return pipeline.publish(store_for(spark, data_dir), name, df)


# --- registry export -------------------------------------------------------

def load_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with checked columns and working names; all other columns pass through."""
    return _reg(spark, data_dir)


# --- the eight marts, each written as a table --------------------------------

def total_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline count of records that carry a registration number; written as a table."""
    return _publish(spark, data_dir, "total_registrations", marts.total_registrations(_reg(spark, data_dir)))


def valid_registrations(spark: SparkSession, data_dir: str, as_of=marts.REPORTING_DATE) -> DataFrame:
    """Records still valid on the reporting date (expiry after its midnight); written as a table."""
    return _publish(spark, data_dir, "valid_registrations", marts.valid_registrations(_reg(spark, data_dir), as_of))


def expired_registrations(spark: SparkSession, data_dir: str, as_of=marts.REPORTING_DATE) -> DataFrame:
    """Whole records expired at midnight of the reporting date; written as a table."""
    return _publish(spark, data_dir, "expired_registrations",
                    marts.expired_registrations(_reg(spark, data_dir), as_of))


def expiring_registrations(spark: SparkSession, data_dir: str, as_of=marts.REPORTING_DATE) -> DataFrame:
    """Whole records valid on the reporting date that expire within six months; written as a table."""
    return _publish(spark, data_dir, "expiring_registrations",
                    marts.expiring_registrations(_reg(spark, data_dir), as_of))


def registrations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per issue year, domestic or foreign by registrant country; written as a table."""
    return _publish(spark, data_dir, "registrations_per_year",
                    marts.registrations_per_year(_reg(spark, data_dir)))


def top_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten manufacturers with most records per registrant origin; written as a table."""
    return _publish(spark, data_dir, "top_manufacturers", marts.top_manufacturers(_reg(spark, data_dir)))


def category_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per category code and manufacturing origin with the category name, in code order;
    written as a table."""
    out = _publish(spark, data_dir, "category_by_origin", marts.category_by_origin(_reg(spark, data_dir)))
    return out.orderBy("category_code", "manufacturing_origin")


def production_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with an address, with the coordinates and GeoJSON point of its address key; written as a table."""
    geocodes = registry.read_geocodes(spark, data_dir)
    return _publish(spark, data_dir, "production_locations",
                    locations.production_locations(_reg(spark, data_dir), geocodes))


def rebuild_marts(spark: SparkSession, data_dir: str, as_of=marts.REPORTING_DATE) -> DataFrame:
    """All eight marts from the given registrations and geocodes; (table_name, row_count)."""
    return pipeline.rebuild_marts(spark, _reg(spark, data_dir), registry.read_geocodes(spark, data_dir),
                                  store_for(spark, data_dir, "marts"), as_of)


def refresh_registry(spark: SparkSession, data_dir: str, as_of=marts.REPORTING_DATE,
                     now: dt.datetime = geo.GEOCODED_AT, resolver=None) -> DataFrame:
    """Dimension, geocodes, then the eight marts, in order; (table_name, row_count)."""
    return pipeline.refresh_registry(spark, data_dir, store_for(spark, data_dir, "refresh"), as_of, now, resolver)


# --- address dimension -------------------------------------------------------

def distinct_site_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exact (address, country) pairs named by the registrations."""
    return addr.distinct_addresses(_reg(spark, data_dir))


def assign_address_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen pairs of the registrations with new ids above the dimension's largest id."""
    return addr.new_address_rows(_reg(spark, data_dir), registry.read_addresses(spark, data_dir))


def extract_manufacturing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension after appending unseen pairs, written as a table.

    It follows from the given tables alone; ``refresh_registry`` keeps ids from run to run.
    """
    return pipeline.extract_addresses(_reg(spark, data_dir), registry.read_addresses(spark, data_dir),
                                      store_for(spark, data_dir))


def pending_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension addresses with no stored geocode row: the geocoding backlog."""
    return addr.pending_addresses(registry.read_addresses(spark, data_dir),
                                  registry.read_geocodes(spark, data_dir))


def next_geocode_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty pending addresses with the lowest ids."""
    return addr.next_geocode_batch(pending_addresses(spark, data_dir))


def addresses_without_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension addresses whose exact pair no registration names any more."""
    return addr.addresses_without_registrations(registry.read_addresses(spark, data_dir), _reg(spark, data_dir))


def orphan_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored geocode rows whose address id left the dimension."""
    return addr.orphan_geocodes(registry.read_geocodes(spark, data_dir), registry.read_addresses(spark, data_dir))


def address_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address texts the dimension keeps apart but the map join treats as one."""
    return addr.address_key_conflicts(registry.read_addresses(spark, data_dir))


# --- geocoding -----------------------------------------------------------------

def _places(spark, data_dir, check_unique=True):
    gazetteer, localities = registry.read_places(spark, data_dir)
    return geo.place_index(gazetteer, localities, check_unique)


def address_suffix_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every suffix of every dimension address, longest first: the places to try."""
    return geo.address_suffix_candidates(registry.read_addresses(spark, data_dir))


def country_fallback_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-resort country place of every dimension address."""
    return geo.country_fallback_candidates(registry.read_addresses(spark, data_dir))


def lookup_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct candidate place with its coordinates from the place lists, or a miss."""
    addresses = registry.read_addresses(spark, data_dir)
    return geo.lookup_places(geo.candidates(addresses), _places(spark, data_dir))


def resolve_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first candidate of every dimension address that the place lists know."""
    addresses = registry.read_addresses(spark, data_dir)
    return geo.resolve_addresses(addresses, geo.candidates(addresses), _places(spark, data_dir)).drop("is_country")


def accepted_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved addresses with non-zero real coordinates and the location text to store."""
    addresses = registry.read_addresses(spark, data_dir)
    resolved = geo.resolve_addresses(addresses, geo.candidates(addresses), _places(spark, data_dir))
    return geo.accepted_geocodes(addresses, resolved)


def resolution_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many addresses resolve by full address, shorter suffix, country, or not at all."""
    addresses = registry.read_addresses(spark, data_dir)
    return geo.resolution_levels(
        geo.resolve_addresses(addresses, geo.candidates(addresses), _places(spark, data_dir)))


def lookup_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution against the lookup service's recorded faults, with its retry and fallback policy."""
    addresses = registry.read_addresses(spark, data_dir)
    return geo.lookup_with_retries(addresses, geo.candidates(addresses), _places(spark, data_dir),
                                   registry.read_faults(spark, data_dir)).drop("faulty")


def geocode_pending_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the whole backlog and write the geocode table after the upsert.

    It follows from the given tables alone; ``refresh_registry`` adds to what earlier runs stored.
    """
    _, table = pipeline.geocode_backlog(registry.read_addresses(spark, data_dir),
                                        registry.read_geocodes(spark, data_dir), _places(spark, data_dir))
    return store_for(spark, data_dir).replace(registry.GEOCODES, table)


def _batches(spark, data_dir, until=None) -> tuple[DataFrame, TableStore]:
    stamp = registry.input_fingerprint(spark, data_dir, [registry.ADDRESSES, registry.GEOCODES, registry.GAZETTEER,
                                                         registry.LOCALITIES])
    log = TableStore(spark, f"{store_for(spark, data_dir, 'batches').root}/{stamp}")
    return backlog.geocode_in_batches(registry.read_addresses(spark, data_dir), registry.read_geocodes(spark, data_dir),
                                      _places(spark, data_dir), log, until=until), log


def geocode_one_batch(spark: SparkSession, data_dir: str, batch: int = 1) -> DataFrame:
    """Geocode the next fifty pending addresses; returns the rows this batch adds to the geocode table.

    The backlog is that of the given tables, and ``batch`` says which fifty of
    it.  Each batch is saved as one commit that ``stored_geocodes`` shows at
    once; a batch saved before is not looked up again.
    """
    saved, _ = _batches(spark, data_dir, batch)
    return saved.where(F.col("batch") == batch).select(F.inline("geocodes"))


def geocode_backlog_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the whole backlog in saved batches of fifty; one row of figures per batch.

    A stop loses one batch at most: the next run on the same tables goes on
    after the last saved one.  At the end the geocode table is written whole.
    """
    saved, log = _batches(spark, data_dir)
    if not log.exists("finished"):
        table = backlog.with_saved_batches(registry.read_geocodes(spark, data_dir), log)
        store_for(spark, data_dir).replace(registry.GEOCODES, table)
        log.replace("finished", saved.select(backlog.SUMMARY))
    return saved.select(backlog.SUMMARY)


def stored_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geocode table with the rows of every batch saved so far."""
    _, log = _batches(spark, data_dir, until=0)
    return backlog.with_saved_batches(registry.read_geocodes(spark, data_dir), log)


def refresh_through_lookup_service(spark: SparkSession, data_dir: str, as_of=marts.REPORTING_DATE,
                                   now: dt.datetime = geo.GEOCODED_AT, resolver=None, from_store: bool = False) -> DataFrame:
    """Refresh addresses, geocodes and marts through a lookup service, leaving out addresses it is known not to find.

    Returns what became of each pending address.  ``resolver`` is a geocoding
    function; without one, the place lists and the recorded faults answer.
    ``from_store`` goes on from the tables that the last run left instead of
    the given ones.  Lookups are saved while they run, for the day of ``now``.
    """
    store = store_for(spark, data_dir, "lookup_service")
    names = [registry.ADDRESSES, registry.GEOCODES, registry.MISSES]
    given = [registry.read_addresses, registry.read_geocodes, registry.read_misses]
    stored = [store.latest_path(name) if from_store else None for name in names]
    dimension, geocodes, misses = [spark.read.parquet(path) if path else read(spark, data_dir) for path, read in zip(stored, given)]
    inputs = registry.input_fingerprint(spark, data_dir, [registry.REGISTRATIONS, *names, registry.GAZETTEER,
                                                          registry.LOCALITIES, registry.FAULTS])
    state = hashlib.sha1(f"{inputs} {stored} {now:%Y-%m-%d}".encode()).hexdigest()[:16]

    def look_up(addresses: DataFrame) -> DataFrame:
        if resolver:
            return geo.ask_service(addresses, resolver)
        return geo.lookup_with_retries(addresses, geo.candidates(addresses), _places(spark, data_dir),
                                       registry.read_faults(spark, data_dir))

    return pipeline.refresh_with_lookups(spark, _reg(spark, data_dir), dimension, geocodes, misses, look_up, store,
                                         TableStore(spark, f"{store.root}/lookups-{state}"), as_of, now)


def regeocode_all_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-resolve every dimension address and upsert the accepted results as a new geocode table."""
    table = pipeline.regeocode_all(registry.read_addresses(spark, data_dir),
                                   registry.read_geocodes(spark, data_dir), _places(spark, data_dir))
    return store_for(spark, data_dir, "regeocode").replace(registry.GEOCODES, table)


# --- map data -------------------------------------------------------------------

def dedupe_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable stored geocode per normalised address text, as the map consumes them."""
    return locations.dedupe_geocodes(registry.read_geocodes(spark, data_dir))


def geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """A GeoJSON point feature text for every stored geocode with real coordinates."""
    return locations.geojson_features(registry.read_geocodes(spark, data_dir))



def production_map_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode all addresses anew, update the production map, and list its points that appeared, moved or went."""
    old = registry.read_geocodes(spark, data_dir)
    stamp = registry.input_fingerprint(spark, data_dir, [registry.REGISTRATIONS, registry.ADDRESSES, registry.GEOCODES,
                                                         registry.GAZETTEER, registry.LOCALITIES])
    store = TableStore(spark, f"{store_for(spark, data_dir, 'map').root}/{stamp}")
    return pipeline.refresh_map(spark, _reg(spark, data_dir), old, regeocode_all_addresses(spark, data_dir), store)


def match_places_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar known place of every address that exact lookup places by country at best."""
    addresses = registry.read_addresses(spark, data_dir)
    gazetteer = registry.read_table(spark, data_dir, registry.GAZETTEER).select("place", "latitude", "longitude")
    localities = registry.read_table(spark, data_dir, registry.LOCALITIES)
    exact = gazetteer.select("place").unionByName(localities.where("level is null or level <> 'country'").select("place"))
    placed = geo.address_suffix_candidates(addresses).join(exact, "place", "left_semi").select(F.col("address_id").alias("id"))
    places = gazetteer.unionByName(localities.select(gazetteer.columns).join(gazetteer, "place", "left_anti"))
    return place_search.most_similar_places(addresses.join(placed, "id", "left_anti"), places)


# --- trends and breakdowns ----------------------------------------------------

def labeled_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with both origin labels and its category name: a reusable fact table."""
    return trends.labeled_registrations(_reg(spark, data_dir))


def expiries_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expiries per calendar month, for the renewal workload calendar."""
    return trends.expiries_per_month(_reg(spark, data_dir))


def expiring_by_manufacturer(spark: SparkSession, data_dir: str, as_of=marts.REPORTING_DATE) -> DataFrame:
    """Per manufacturer, records expiring within six months of the reporting date."""
    return trends.expiring_by_manufacturer(_reg(spark, data_dir), as_of)


def valid_registrations_by_country(spark: SparkSession, data_dir: str, as_of=marts.REPORTING_DATE) -> DataFrame:
    """Records valid on the reporting date per exact manufacturing-country text."""
    return trends.valid_registrations_by_country(_reg(spark, data_dir), as_of)


def registrations_per_year_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per issue year, category code and manufacturing origin."""
    return trends.registrations_per_year_by_category(_reg(spark, data_dir))


def manufacturer_share_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manufacturer's share of the records of its registrant origin."""
    return trends.manufacturer_share_by_origin(_reg(spark, data_dir))


def registrations_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change in records per registrant origin."""
    return trends.registrations_growth_by_year(_reg(spark, data_dir))


def cumulative_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of records over issue years per registrant origin."""
    return trends.cumulative_registrations(_reg(spark, data_dir))


def dosage_form_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per category code and exact dosage form."""
    return trends.dosage_form_by_category(_reg(spark, data_dir))


def top_manufacturers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten manufacturers with most records issued in each year."""
    return trends.top_manufacturers_by_year(_reg(spark, data_dir))


def registrations_per_year_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year counts kept up to date from records loaded since the previous refresh."""
    stamp = registry.input_fingerprint(spark, data_dir, [registry.REGISTRATIONS])
    store = TableStore(spark, f"{store_for(spark, data_dir, 'incremental').root}/{stamp}")
    return pipeline.yearly_counts_incremental(spark, data_dir, store)


# --- data quality --------------------------------------------------------------

def _raw(spark, data_dir):
    return registry.raw_registrations(spark, data_dir)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export column: nulls, blank strings and distinct values."""
    return profiles.column_null_profile(_raw(spark, data_dir))


def date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with missing or implausible dates, per kind of problem."""
    return profiles.date_anomalies(_raw(spark, data_dir))


def manufacturer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturer names that differ only in case or spacing."""
    return profiles.manufacturer_name_variants(_raw(spark, data_dir))


def manufacturer_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manufacturer: records, distinct sites and countries, first and last issue."""
    return profiles.manufacturer_sites(_raw(spark, data_dir))


def duplicate_registration_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration numbers on several records, with how the records differ."""
    return profiles.duplicate_registration_numbers(_raw(spark, data_dir))


def current_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest record of every registration number."""
    return profiles.current_registrations(_raw(spark, data_dir))


def distinct_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with exact reloads removed."""
    return profiles.distinct_registrations(_raw(spark, data_dir))


def ingredient_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct manufacturers per active ingredient."""
    return profiles.ingredient_frequency(_raw(spark, data_dir))


# --- geocode checks and map aggregates ------------------------------------------

def geocode_coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of records with an address that the map can place, per manufacturing country."""
    return geo_checks.geocode_coverage_by_country(_reg(spark, data_dir), registry.read_geocodes(spark, data_dir))


def sites_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded sites and distinct map points per manufacturing country."""
    return geo_checks.sites_per_country(registry.read_geocodes(spark, data_dir))


def production_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and manufacturers per one-degree cell of production location."""
    return geo_checks.production_grid_density(_reg(spark, data_dir), registry.read_geocodes(spark, data_dir))


def registrations_per_place_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records under every place level of their address, for drill-down maps."""
    return geo_checks.registrations_per_place_suffix(_reg(spark, data_dir))


def geocode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address keys whose usable stored geocodes disagree, with their largest distance."""
    return geo_checks.geocode_conflicts(registry.read_geocodes(spark, data_dir))


def geocode_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored geocodes over 1,500 km from their country's reference point."""
    return geo_checks.geocode_distance_outliers(registry.read_geocodes(spark, data_dir),
                                                registry.read_table(spark, data_dir, registry.LOCALITIES))


def stale_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored geocodes whose coordinates differ from today's resolution of the address."""
    addresses = registry.read_addresses(spark, data_dir)
    resolved = geo.resolve_addresses(addresses, geo.candidates(addresses), _places(spark, data_dir))
    return geo_checks.stale_geocodes(registry.read_geocodes(spark, data_dir), resolved)


def nearest_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest known locality of every usable stored geocode."""
    return geo_checks.nearest_locality(registry.read_geocodes(spark, data_dir),
                                       registry.read_table(spark, data_dir, registry.LOCALITIES))


def unresolved_backlog_by_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending addresses ranked by how many records name them."""
    return geo_checks.unresolved_backlog_by_impact(pending_addresses(spark, data_dir), _reg(spark, data_dir))


# --- identity, sampling, approximate and learned reports -------------------------

def manufacturer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturer spellings grouped by shared production addresses."""
    return entities.manufacturer_clusters(_reg(spark, data_dir))


def manufacturer_entity_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturer spellings of one company matched across typos, legal forms and accents."""
    return entities.manufacturer_entity_matching(_reg(spark, data_dir))


def geocode_rounds_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-by-round geocoding statistics.

    Rounds are persisted in a work area keyed by the inputs' fingerprint, so a
    rerun after a stop skips the rounds already finished.
    """
    stamp = registry.input_fingerprint(spark, data_dir, [registry.ADDRESSES, registry.GAZETTEER,
                                                         registry.LOCALITIES])
    work = TableStore(spark, f"{store_for(spark, data_dir, 'rounds').root}/{stamp}")
    return pipeline.geocode_rounds(registry.read_addresses(spark, data_dir), _places(spark, data_dir), work)


def approx_distinct_manufacturers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct manufacturers per issue year (HyperLogLog++)."""
    return approx.approx_distinct_manufacturers_per_year(_reg(spark, data_dir))


def approx_validity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile validity days per category."""
    return approx.approx_validity_quantiles(_reg(spark, data_dir))


def approx_top_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredients named by at least one percent of the records that list ingredients."""
    return approx.top_ingredients(_raw(spark, data_dir))


def sampled_registration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """An exact one-percent random sample per origin and category, for manual audit."""
    return approx.sampled_registration_audit(_reg(spark, data_dir))


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on records loaded before the cutoff, save the model, predict the later records."""
    raw = _raw(spark, data_dir)
    model = ml.train_category_model(raw)
    path = store_for(spark, data_dir, "models").next_path("category_classifier")
    model.write().save(path)
    return ml.predict_categories(PipelineModel.load(path), raw)


def site_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded sites grouped into regional clusters for map aggregation."""
    return ml.site_clusters(registry.read_geocodes(spark, data_dir))


def registration_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly new registrations per origin forecast for the next twelve months."""
    return ml.volume_forecast(ml.monthly_issue_counts(_reg(spark, data_dir)))


def renewal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each validity period's end to the next issue of the same number."""
    return trends.renewal_gaps(_reg(spark, data_dir))


def registrant_manufacturer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrant companies and the manufacturers whose products they register."""
    return trends.registrant_manufacturer_links(_reg(spark, data_dir))


def decision_lag_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the approving decision to the issue date, per issue year."""
    return trends.decision_lag_by_year(_reg(spark, data_dir))


def shelf_life_by_dosage_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shelf life in months per dosage form."""
    return trends.shelf_life_by_dosage_form(_reg(spark, data_dir))


# --- the registry's past and coming gaps ------------------------------------------

def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline figures at every past month end."""
    return history.dashboard_history(registry.raw_registrations(spark, data_dir))


def registration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each registration number, written as a table."""
    return _publish(spark, data_dir, "registration_history",
                    history.registration_history(registry.raw_registrations(spark, data_dir)))


def supply_gaps(spark: SparkSession, data_dir: str, as_of=marts.REPORTING_DATE) -> DataFrame:
    """Ingredient combinations whose last valid registration expires within six months."""
    return history.supply_gaps(registry.raw_registrations(spark, data_dir), as_of)


def alternatives_to_expiring_products(spark: SparkSession, data_dir: str, as_of=marts.REPORTING_DATE) -> DataFrame:
    """Products that could replace each one whose registration expires within six months."""
    return history.alternatives_to_expiring_products(registry.raw_registrations(spark, data_dir), as_of)
