"""Rental listings and census data: bronze, silver and gold layers, type-2 history, marts and the
questions answered from them.

Monthly listing scrapes land as text files (``listings_MM_YYYY.csv``), one per month. Bronze keeps
the text and adds a repeatable key; silver types and cleans it; history tables keep every version
of hosts, listings and areas across the monthly loads; the gold star joins facts to those
dimensions by natural key and resolves unknown keys to an unknown member; marts aggregate the
star per area, property type and month.

Dimensions are joined only after being reduced to one row per join key (or to the distinct keys
that matter), so extra history versions never multiply fact rows.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import (digits_to_int, digits_to_long, flag, is_digits, lower_trim, normalize_text,
                                     parse_mixed_date, safe_divide, surrogate_key)
from quarry.operators.history import (FAR_PAST, add_unknown_member, backdate_first_version, open_versions,
                                      scd2_from_loads)
from quarry.operators.relational import resolve_key, top_bottom_k, top_n_per_group
from quarry.sources.tables import read_table, save_table

# The 22 raw listing columns, in file order.
LISTING_COLUMNS = [
    "LISTING_ID", "SCRAPE_ID", "SCRAPED_DATE", "HOST_ID", "HOST_NAME", "HOST_SINCE", "HOST_IS_SUPERHOST",
    "HOST_NEIGHBOURHOOD", "LISTING_NEIGHBOURHOOD", "PROPERTY_TYPE", "ROOM_TYPE", "ACCOMMODATES", "PRICE",
    "HAS_AVAILABILITY", "AVAILABILITY_30", "NUMBER_OF_REVIEWS", "REVIEW_SCORES_RATING", "REVIEW_SCORES_ACCURACY",
    "REVIEW_SCORES_CLEANLINESS", "REVIEW_SCORES_CHECKIN", "REVIEW_SCORES_COMMUNICATION", "REVIEW_SCORES_VALUE",
]

# Cleaning tokens: text (after trimming and lower-casing) that counts as a missing value.
HOST_NAME_JUNK = ("nan", "none", "")
HOST_AREA_JUNK = ("nan", "none", "overseas", "")
LISTING_AREA_JUNK = ("nan", "none", "overseas", "")
LISTING_DIM_AREA_JUNK = ("nan", "unknown", "")
AVAILABLE_FLAGS = ("t", "true", "yes", "1")

NO_ADDRESS = "no address"
NO_NEIGHBOURHOOD = "no neighbourhood"
UNKNOWN = "unknown"

SCORE_COLUMNS = ["review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
                 "review_scores_checkin", "review_scores_communication", "review_scores_value"]


# ---------------------------------------------------------------------------------------------
# Landed files
# ---------------------------------------------------------------------------------------------

def file_month(source_file: Column) -> Column:
    """The first day of a landed file's month, from its name ``listings_MM_YYYY.csv``."""
    m = F.regexp_extract(source_file, r"(\d{1,2})_(\d{4})", 1)
    y = F.regexp_extract(source_file, r"(\d{1,2})_(\d{4})", 2)
    return F.try_to_date(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lit("01")), "yyyy-MM-dd")


@dataclass(frozen=True)
class Load:
    run: int
    source_file: str
    month: str  # yyyy-MM-dd, first day of the file's month
    as_of: str  # first moment after the file's month


def landed_files(raw: DataFrame) -> list[Load]:
    """The landed files in month order (one small row per file reaches the driver)."""
    files = (raw.select("source_file").distinct()
             .select("source_file", file_month(F.col("source_file")).alias("month"))
             .orderBy(F.col("month").asc_nulls_last(), "source_file").collect())
    out = []
    for i, r in enumerate(files, start=1):
        month = r["month"]
        if month is None:
            as_of = None
        else:
            nxt = (month.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)
            as_of = f"{nxt:%Y-%m-%d} 00:00:00"
        out.append(Load(i, r["source_file"], None if month is None else f"{month:%Y-%m-%d}", as_of))
    return out


def runs_frame(spark: SparkSession, loads: list[Load]) -> DataFrame:
    return spark.createDataFrame([(ld.run, ld.source_file, ld.as_of) for ld in loads],
                                 "run int, source_file string, as_of string") \
                .withColumn("as_of", F.col("as_of").cast("timestamp_ntz"))


def final_as_of(loads: list[Load]) -> str:
    """The time that stands in for a missing scrape date: the end of the latest landed month."""
    known = [ld.as_of for ld in loads if ld.as_of]
    return max(known) if known else FAR_PAST


# ---------------------------------------------------------------------------------------------
# Bronze and silver
# ---------------------------------------------------------------------------------------------

def bronze_listings(raw: DataFrame) -> DataFrame:
    """Raw text rows plus ``id``, a repeatable key over the raw listing id, host id and scrape date."""
    return raw.select(surrogate_key("LISTING_ID", "HOST_ID", "SCRAPED_DATE").alias("id"), *LISTING_COLUMNS)


def _nan_to_null(c: Column) -> Column:
    return F.when(c == F.lit("NaN"), F.lit(None).cast("string")).otherwise(c)


def silver_listings(bronze: DataFrame) -> DataFrame:
    """Typed and cleaned scrapes, with the defaults for missing values: price, availability and
    review count 0; rating and value score 100; the four other scores 10. Keeps rows with a
    listing id or a host id."""
    c = F.col

    def number_or(col: str, default, dtype: str) -> Column:
        v = _nan_to_null(c(col)).try_cast(dtype)
        return F.coalesce(v, F.lit(default).cast(dtype))

    def area(col: str) -> Column:
        return F.lower(F.when(c(col) == F.lit("NaN"), F.lit(NO_ADDRESS)).otherwise(c(col)))

    price = F.when(c("PRICE").isNull() | c("PRICE").isin("0", "NaN"), F.lit(0).cast("decimal(10,2)")) \
             .otherwise(F.coalesce(c("PRICE").try_cast("decimal(10,2)"), F.lit(0).cast("decimal(10,2)")))
    scores = {
        "review_scores_rating": number_or("REVIEW_SCORES_RATING", 100, "decimal(5,2)"),
        "review_scores_accuracy": number_or("REVIEW_SCORES_ACCURACY", 10, "decimal(5,2)"),
        "review_scores_cleanliness": number_or("REVIEW_SCORES_CLEANLINESS", 10, "decimal(5,2)"),
        "review_scores_checkin": number_or("REVIEW_SCORES_CHECKIN", 10, "decimal(5,2)"),
        "review_scores_communication": number_or("REVIEW_SCORES_COMMUNICATION", 10, "decimal(5,2)"),
        "review_scores_value": number_or("REVIEW_SCORES_VALUE", 100, "decimal(5,2)"),
    }
    out = bronze.select(
        "id",
        digits_to_long("LISTING_ID").alias("listing_id"),
        digits_to_long("SCRAPE_ID").alias("scrape_id"),
        parse_mixed_date("SCRAPED_DATE").alias("scraped_date"),
        parse_mixed_date("HOST_SINCE").alias("host_since"),
        digits_to_long("HOST_ID").alias("host_id"),
        F.lower("HOST_NAME").alias("host_name"),
        flag("HOST_IS_SUPERHOST", ["t"]).alias("is_superhost"),
        area("HOST_NEIGHBOURHOOD").alias("host_neighbourhood"),
        area("LISTING_NEIGHBOURHOOD").alias("listing_neighbourhood"),
        F.lower("PROPERTY_TYPE").alias("property_type"),
        F.lower("ROOM_TYPE").alias("room_type"),
        digits_to_int("ACCOMMODATES").alias("accommodates"),
        price.alias("price"),
        flag("HAS_AVAILABILITY", ["t"]).alias("has_availability"),
        number_or("AVAILABILITY_30", 0, "int").alias("availability_30"),
        number_or("NUMBER_OF_REVIEWS", 0, "int").alias("review_count"),
        *[v.alias(k) for k, v in scores.items()],
    )
    return out.filter(F.col("listing_id").isNotNull() | F.col("host_id").isNotNull())


def _scrape_time(col: str, as_of: str) -> Column:
    """A parsed scrape date at midnight; a missing one becomes ``as_of``."""
    return F.coalesce(parse_mixed_date(col).cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz"))


def host_rows(bronze: DataFrame, scraped: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned host attributes of every bronze row whose host id is digits (``carry`` columns kept)."""
    name = lower_trim("HOST_NAME")
    return bronze.filter(is_digits(F.col("HOST_ID"))).select(*carry,
        digits_to_long("HOST_ID").alias("host_id"),
        F.when(name.isNull() | name.isin(list(HOST_NAME_JUNK)), F.col("HOST_ID")).otherwise(name).alias("host_name"),
        F.coalesce(parse_mixed_date("HOST_SINCE"), F.lit("1900-01-01").cast("date")).alias("host_since"),
        flag("HOST_IS_SUPERHOST", ["t"]).alias("is_superhost"),
        normalize_text("HOST_NEIGHBOURHOOD", HOST_AREA_JUNK, NO_ADDRESS).alias("host_neighbourhood"),
        scraped.alias("scraped_date"))


HOST_ATTRS = ["host_name", "host_since", "is_superhost", "host_neighbourhood"]


def silver_host(bronze: DataFrame, as_of: str) -> DataFrame:
    """Latest cleaned attributes per host: the row with the latest scrape date, ties to the greatest
    (name, since, superhost, area). A grouped maximum, so hot hosts pre-aggregate map-side."""
    rows = host_rows(bronze, _scrape_time("SCRAPED_DATE", as_of))
    best = rows.groupBy("host_id").agg(F.max(F.struct("scraped_date", *HOST_ATTRS)).alias("b"))
    return best.select("host_id", *[F.col(f"b.{a}").alias(a) for a in HOST_ATTRS], F.col("b.scraped_date").alias("scraped_date"))


LISTING_DIM_ATTRS = ["property_type", "room_type", "has_availability", "listing_neighbourhood", "host_id", "scrape_id"]
LISTING_DIM_COLUMNS = ["id", "listing_id", "host_id", "scrape_id", "scraped_date", "property_type", "room_type",
                       "has_availability", "listing_neighbourhood"]


def listing_dim_rows(bronze: DataFrame, scraped: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    return bronze.filter(is_digits(F.col("LISTING_ID"))).select(
        *carry, "id",
        digits_to_long("LISTING_ID").alias("listing_id"),
        digits_to_long("HOST_ID").alias("host_id"),
        digits_to_long("SCRAPE_ID").alias("scrape_id"),
        scraped.alias("scraped_date"),
        lower_trim("PROPERTY_TYPE").alias("property_type"),
        lower_trim("ROOM_TYPE").alias("room_type"),
        flag(lower_trim("HAS_AVAILABILITY"), AVAILABLE_FLAGS).alias("has_availability"),
        normalize_text("LISTING_NEIGHBOURHOOD", LISTING_DIM_AREA_JUNK, NO_NEIGHBOURHOOD).alias("listing_neighbourhood"))


def silver_listing_dim(bronze: DataFrame, as_of: str) -> DataFrame:
    """One cleaned row per bronze scrape of a listing with a digit id, repeats kept."""
    return listing_dim_rows(bronze, _scrape_time("SCRAPED_DATE", as_of))


def suburb_to_area(suburbs: DataFrame) -> DataFrame:
    """One area per suburb (cleaned names); a suburb under several areas takes the smallest name."""
    return (suburbs.select(lower_trim("SUBURB_NAME").alias("suburb"), lower_trim("LGA_NAME").alias("lga_name"))
            .groupBy("suburb").agg(F.min("lga_name").alias("lga_name")))


def area_codes(lgas: DataFrame) -> DataFrame:
    """One code per cleaned area name."""
    return (lgas.select(lower_trim("LGA_NAME").alias("lga_name"), F.col("LGA_CODE").alias("lga_code"))
            .groupBy("lga_name").agg(F.min("lga_code").alias("lga_code")))


def host_area_rows(bronze: DataFrame, scraped: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    return bronze.select(*carry, normalize_text("HOST_NEIGHBOURHOOD", HOST_AREA_JUNK, NO_ADDRESS).alias("host_neighbourhood"),
                         scraped.alias("scraped_date"))


def map_host_areas(areas: DataFrame, suburbs: DataFrame, lgas: DataFrame) -> DataFrame:
    """Add the area name and code of each cleaned host suburb."""
    sub = suburb_to_area(suburbs)
    codes = area_codes(lgas)
    j = areas.join(sub, areas["host_neighbourhood"] == sub["suburb"], "left").drop("suburb")
    j = j.withColumn("lga_name", F.coalesce("lga_name", F.lit(NO_ADDRESS)))
    j = j.join(codes, "lga_name", "left").withColumn("lga_code", F.coalesce("lga_code", F.lit(UNKNOWN)))
    return j.select("host_neighbourhood", "lga_code", "lga_name", *[c for c in areas.columns if c != "host_neighbourhood"])


def silver_host_area(bronze: DataFrame, suburbs: DataFrame, lgas: DataFrame, as_of: str) -> DataFrame:
    """One row per cleaned host suburb with its area name and code and latest scrape time."""
    latest = host_area_rows(bronze, _scrape_time("SCRAPED_DATE", as_of)) \
        .groupBy("host_neighbourhood").agg(F.max("scraped_date").alias("scraped_date"))
    return map_host_areas(latest, suburbs, lgas).select("host_neighbourhood", "lga_code", "lga_name", "scraped_date")


def listing_area_rows(bronze: DataFrame, scraped: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    return bronze.select(*carry, normalize_text("LISTING_NEIGHBOURHOOD", LISTING_AREA_JUNK, NO_ADDRESS)
                         .alias("listing_neighbourhood"), scraped.alias("scraped_date"))


def map_listing_areas(areas: DataFrame, lgas: DataFrame) -> DataFrame:
    """Match each cleaned listing area straight to an area code; a miss has code ``unknown`` and no name."""
    codes = area_codes(lgas).select(F.col("lga_name").alias("__name"), "lga_code")
    j = areas.join(codes, areas["listing_neighbourhood"] == codes["__name"], "left")
    j = j.withColumn("lga_name", F.col("__name")).withColumn("lga_code", F.coalesce("lga_code", F.lit(UNKNOWN)))
    return j.select("listing_neighbourhood", "lga_code", "lga_name",
                    *[c for c in areas.columns if c != "listing_neighbourhood"])


def silver_listing_area(bronze: DataFrame, lgas: DataFrame, as_of: str) -> DataFrame:
    latest = listing_area_rows(bronze, _scrape_time("SCRAPED_DATE", as_of)) \
        .groupBy("listing_neighbourhood").agg(F.max("scraped_date").alias("scraped_date"))
    return map_listing_areas(latest, lgas).select("listing_neighbourhood", "lga_code", "lga_name", "scraped_date")


# ---------------------------------------------------------------------------------------------
# History across monthly loads
# ---------------------------------------------------------------------------------------------

def _tagged_bronze(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Bronze rows with ``run``: the position of their file in month order."""
    tagged = raw.join(F.broadcast(runs.select("source_file", "run")), "source_file")
    return tagged.select(surrogate_key("LISTING_ID", "HOST_ID", "SCRAPED_DATE").alias("id"), *LISTING_COLUMNS, "run")


def _scraped_or_null() -> Column:
    return parse_mixed_date("SCRAPED_DATE").cast("timestamp_ntz")


HOST_HISTORY_COLUMNS = ["host_id", *HOST_ATTRS, "scraped_date", "valid_from", "valid_to"]
LISTING_HISTORY_COLUMNS = [*LISTING_DIM_COLUMNS, "valid_from", "valid_to"]
AREA_HISTORY_COLUMNS = ["lga_code", "lga_name", "scraped_date", "valid_from", "valid_to"]


def history_host(raw: DataFrame, runs: DataFrame, last_run: int | None = None) -> DataFrame:
    """Type-2 history of silver hosts over the monthly loads (key ``host_id``)."""
    rows = host_rows(_tagged_bronze(raw, runs), _scraped_or_null(), carry=("run",))
    hist = scd2_from_loads(rows, "host_id", "scraped_date", HOST_ATTRS, runs, last_run)
    return hist.select(*HOST_HISTORY_COLUMNS)


def history_listing(raw: DataFrame, runs: DataFrame, last_run: int | None = None) -> DataFrame:
    """Type-2 history of silver listing scrapes (key ``id``); repeated ids reduce to the greatest row."""
    rows = listing_dim_rows(_tagged_bronze(raw, runs), _scraped_or_null(), carry=("run",))
    hist = scd2_from_loads(rows, "id", "scraped_date", [*LISTING_DIM_ATTRS, "listing_id"], runs, last_run)
    return hist.select(*LISTING_HISTORY_COLUMNS)


def history_host_area(raw: DataFrame, runs: DataFrame, suburbs: DataFrame, lgas: DataFrame,
                      last_run: int | None = None) -> DataFrame:
    """Type-2 history of host suburbs and their area mapping (key ``host_neighbourhood``)."""
    rows = host_area_rows(_tagged_bronze(raw, runs), _scraped_or_null(), carry=("run",))
    hist = scd2_from_loads(rows, "host_neighbourhood", "scraped_date", [], runs, last_run)
    return map_host_areas(hist, suburbs, lgas).select("host_neighbourhood", *AREA_HISTORY_COLUMNS)


def history_listing_area(raw: DataFrame, runs: DataFrame, lgas: DataFrame,
                         last_run: int | None = None) -> DataFrame:
    """Type-2 history of listing areas and their codes (key ``listing_neighbourhood``)."""
    rows = listing_area_rows(_tagged_bronze(raw, runs), _scraped_or_null(), carry=("run",))
    hist = scd2_from_loads(rows, "listing_neighbourhood", "scraped_date", [], runs, last_run)
    return map_listing_areas(hist, lgas).select("listing_neighbourhood", *AREA_HISTORY_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Gold star
# ---------------------------------------------------------------------------------------------

FAR_PAST_DATE = "1900-01-01"


def dim_host(history: DataFrame) -> DataFrame:
    """Host versions with the first load backdated, plus the unknown host 0."""
    dim = backdate_first_version(history)
    return add_unknown_member(dim, {"host_id": 0, "host_name": UNKNOWN, "host_since": FAR_PAST_DATE,
                                    "is_superhost": True, "host_neighbourhood": UNKNOWN, "scraped_date": FAR_PAST,
                                    "valid_from": FAR_PAST, "valid_to": None})


def dim_listing(history: DataFrame) -> DataFrame:
    """Listing-scrape versions with the first load backdated, plus the unknown listing 0."""
    dim = backdate_first_version(history)
    return add_unknown_member(dim, {"id": "0", "listing_id": 0, "host_id": 0, "scrape_id": 0, "scraped_date": FAR_PAST,
                                    "property_type": UNKNOWN, "room_type": UNKNOWN, "has_availability": True,
                                    "listing_neighbourhood": UNKNOWN, "valid_from": FAR_PAST, "valid_to": None})


def dim_area(history: DataFrame, key: str) -> DataFrame:
    """Area versions with the first load backdated, plus the unknown area with code ``'0'``."""
    dim = backdate_first_version(history)
    return add_unknown_member(dim, {key: UNKNOWN, "lga_name": UNKNOWN, "lga_code": "0", "scraped_date": FAR_PAST,
                                    "valid_from": FAR_PAST, "valid_to": None})


def census_medians(g02: DataFrame) -> DataFrame:
    """Typed census medians and averages per area; text that is not a number gives NULL."""
    def whole(c: str) -> Column:
        return F.trim(F.col(c)).try_cast("int")
    return g02.select(
        F.replace(F.col("LGA_CODE_2016"), F.lit("LGA"), F.lit("")).try_cast("int").alias("lga_code"),
        whole("Median_age_persons").alias("median_age"),
        whole("Median_mortgage_repay_monthly").alias("median_mortgage_repay"),
        whole("Median_tot_prsnl_inc_weekly").alias("median_personal_income"),
        whole("Median_rent_weekly").alias("median_rent"),
        whole("Median_tot_fam_inc_weekly").alias("median_family_income"),
        F.trim(F.col("Average_num_psns_per_bedroom")).try_cast("decimal(3,1)").alias("average_persons_per_bedroom"),
        whole("Median_tot_hhd_inc_weekly").alias("median_household_income"),
        F.trim(F.col("Average_household_size")).try_cast("decimal(3,1)").alias("average_household_size"))


# Census person counts that are not carried into the population table (schooling and dwellings).
CENSUS_DROPPED_PREFIXES = ("High_yr_schl_comp_", "Count_psns_occ_priv_dwgs_", "Count_Persons_other_dwgs_")


def census_column_name(raw: str) -> str:
    """Our name for a census count: lower case, ``Tot_P`` spelt out as ``total_persons``, the
    ``_yr`` of age bands dropped and ``85ov`` written ``85_plus``."""
    import re

    name = raw.lower()
    name = re.sub(r"^tot_p_", "total_persons_", name)
    name = re.sub(r"^age_(\d+)_(\d+)_yr_", r"age_\1_\2_", name)
    name = re.sub(r"^age_85ov_", "age_85_plus_", name)
    return name


def census_population(g01: DataFrame) -> DataFrame:
    """Integer area code and the person counts as whole numbers, schooling and dwelling columns left out."""
    cols = [c for c in g01.columns if c != "LGA_CODE_2016" and not c.startswith(CENSUS_DROPPED_PREFIXES)]
    return g01.select(
        F.replace(F.col("LGA_CODE_2016"), F.lit("LGA"), F.lit("")).try_cast("int").alias("lga_code"),
        *[F.trim(F.col(c)).try_cast("int").alias(census_column_name(c)) for c in cols])


def resolve_fact_keys(silver: DataFrame, dims: "Star") -> DataFrame:
    """Keep each key found in its dimension, else 0 or ``unknown``; the row count is unchanged.
    A key whose dimension is not built is dropped."""
    out = silver
    for key, dim, unknown in (("listing_id", dims.listing, 0), ("host_id", dims.host, 0),
                              ("host_neighbourhood", dims.host_area, UNKNOWN),
                              ("listing_neighbourhood", dims.listing_area, UNKNOWN)):
        out = out.drop(key) if dim is None else resolve_key(out, key, dim, key, unknown)
    return out


FACT_KEYS = ["id", "listing_id", "host_id", "host_neighbourhood", "listing_neighbourhood", "scraped_date"]


def _fact(silver: DataFrame, dims: "Star", measures: Sequence[str]) -> DataFrame:
    rows = resolve_fact_keys(silver, dims)
    return rows.select(*[k for k in FACT_KEYS if k in rows.columns], *measures)


def fact_listing(silver: DataFrame, dims: "Star") -> DataFrame:
    return _fact(silver, dims, ["accommodates", "availability_30", "price"])


def fact_reviews(silver: DataFrame, dims: "Star") -> DataFrame:
    return _fact(silver, dims, ["review_count", *SCORE_COLUMNS])


@dataclass
class Star:
    """The gold layer: four dimensions, two facts and two census tables."""
    host: DataFrame | None = None
    listing: DataFrame | None = None
    host_area: DataFrame | None = None
    listing_area: DataFrame | None = None
    facts: DataFrame | None = None
    reviews: DataFrame | None = None
    medians: DataFrame | None = None
    population: DataFrame | None = None


@dataclass
class RentalInputs:
    raw: DataFrame
    suburbs: DataFrame
    lgas: DataFrame
    g01: DataFrame
    g02: DataFrame
    loads: list[Load]
    runs: DataFrame

    @property
    def as_of(self) -> str:
        return final_as_of(self.loads)

    @property
    def last_run(self) -> int:
        return len(self.loads)


def read_inputs(spark: SparkSession, folder: str) -> RentalInputs:
    raw = read_table(spark, folder, "listing_scrapes")
    loads = landed_files(raw)
    return RentalInputs(raw, read_table(spark, folder, "lga_suburbs"), read_table(spark, folder, "lga_codes"),
                        read_table(spark, folder, "census_g01"), read_table(spark, folder, "census_g02"),
                        loads, runs_frame(spark, loads))


DIMENSIONS = ("host", "listing", "host_area", "listing_area")


def build_star(inp: RentalInputs, checkpoint: bool = True, dims: Sequence[str] = DIMENSIONS) -> Star:
    """History, dimensions, facts and census tables from all landed files.

    Only the dimensions named in ``dims`` are built; facts then lack the keys of the others. The
    histories are read by the backdating, the fact key resolution and the marts, so they are
    materialized (written and read back) once; the dimensions are cheap projections of them. Facts
    are not written: a mart reads each fact table once, straight from the silver layer.
    """
    def keep(df: DataFrame, name: str) -> DataFrame:
        return save_table(df, name) if checkpoint else df

    star = Star()
    if "host" in dims:
        star.host = dim_host(keep(history_host(inp.raw, inp.runs, inp.last_run), "rentals_snapshot_host"))
    if "listing" in dims:
        star.listing = dim_listing(keep(history_listing(inp.raw, inp.runs, inp.last_run), "rentals_snapshot_listing"))
    if "host_area" in dims:
        star.host_area = dim_area(keep(history_host_area(inp.raw, inp.runs, inp.suburbs, inp.lgas, inp.last_run),
                                       "rentals_snapshot_host_area"), "host_neighbourhood")
    if "listing_area" in dims:
        star.listing_area = dim_area(keep(history_listing_area(inp.raw, inp.runs, inp.lgas, inp.last_run),
                                          "rentals_snapshot_listing_area"), "listing_neighbourhood")
    silver = silver_listings(bronze_listings(inp.raw))
    star.facts = fact_listing(silver, star)
    star.reviews = fact_reviews(silver, star)
    star.medians = census_medians(inp.g02)
    star.population = census_population(inp.g01)
    return star


# ---------------------------------------------------------------------------------------------
# Marts
# ---------------------------------------------------------------------------------------------

def _month_year() -> Column:
    return F.date_format("scraped_date", "MM-yyyy")


def _stays() -> Column:
    return F.lit(30) - F.col("availability_30")


def _revenue() -> Column:
    return _stays() * F.col("price")


def _ever(dim: DataFrame, key: str, flag_col: str, alias: str) -> DataFrame:
    """Whether any version of a key has the flag set (``bool_or``), one row per key."""
    return dim.groupBy(key).agg(F.bool_or(flag_col).alias(alias))


def _price_measures(active: Column) -> list[Column]:
    price = F.when(active, F.col("price"))
    return [F.min(price).alias("min_price"), F.max(price).alias("max_price"),
            F.round(F.median(price), 2).cast("double").alias("median_price"),
            F.round(F.avg(price), 2).cast("double").alias("avg_price")]


def _by_month_and_host(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add each scrape's month and ``__host``, true for one row of every host in each group of ``keys`` and month.

    Counting these rows counts the hosts. A distinct count beside a median would keep the median's prices anew for every host.
    """
    monthly = rows.withColumns({"month_year": _month_year(), "__month": F.trunc("scraped_date", "month")})
    first = F.row_number().over(Window.partitionBy(*keys, "__month", "host_id").orderBy("host_id")) == 1
    return monthly.withColumn("__host", first & F.col("host_id").isNotNull())


def mart_listing_area(star: Star) -> DataFrame:
    """Per listing area and month: active and inactive listings (active and superhost mean ever),
    prices, hosts, superhost rate, rating, stays, revenue, month-on-month changes and active rate."""
    active = _ever(star.listing, "listing_id", "has_availability", "active")
    superhost = _ever(star.host, "host_id", "is_superhost", "superhost")
    rating = star.reviews.groupBy("listing_id").agg(F.avg("review_scores_rating").alias("rating"))
    rows = (star.facts.join(active, "listing_id", "left").join(superhost, "host_id", "left")
            .join(rating, "listing_id", "left")
            .withColumn("active", F.coalesce("active", F.lit(False)))
            .withColumn("superhost", F.coalesce("superhost", F.lit(False))))
    a = F.col("active")
    m = (_by_month_and_host(rows, ["listing_neighbourhood"]).groupBy("listing_neighbourhood", "month_year", "__month")
         .agg(F.count_if(a).alias("total_active_listings"), F.count_if(~a).alias("total_inactive_listings"),
              *_price_measures(a),
              F.count_if("__host").alias("distinct_hosts"),
              F.count_if(F.col("__host") & F.col("superhost")).alias("__super"),
              F.round(F.avg(F.when(a, F.col("rating"))), 2).cast("double").alias("avg_review_scores_rating"),
              F.coalesce(F.sum(F.when(a, _stays())), F.lit(0)).cast("bigint").alias("total_stays"),
              F.round(F.avg(F.when(a, _revenue())), 2).cast("double").alias("avg_estimated_revenue_per_active_listing"),
              F.count(F.lit(1)).alias("__rows")))
    return _finish_mart(m, ["listing_neighbourhood"], [
        "listing_neighbourhood", "month_year", "total_active_listings", "total_inactive_listings", "min_price",
        "max_price", "median_price", "avg_price", "distinct_hosts", "superhost_rate", "avg_review_scores_rating",
        "total_stays", "avg_estimated_revenue_per_active_listing", "pct_change_active_listings",
        "pct_change_inactive_listings", "active_listing_rate"])


def _finish_mart(m: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    # Rows without a scrape month sort last and get no change, so they never act as a previous month.
    w = Window.partitionBy(*keys).orderBy(F.col("__month").asc_nulls_last())

    def change(c: str) -> Column:
        prev = F.lag(F.col(c)).over(w)
        pct = F.round(F.try_divide((F.col(c) - prev) * F.lit(100.0), prev.cast("double")), 2)
        return F.when(F.col("__month").isNotNull(), pct)

    m = m.withColumns({
        "superhost_rate": F.round(safe_divide(F.col("__super") * 100.0, F.col("distinct_hosts")), 2),
        "active_listing_rate": F.round(safe_divide(F.col("total_active_listings") * 100.0, F.col("__rows")), 2),
        "pct_change_active_listings": change("total_active_listings"),
        "pct_change_inactive_listings": change("total_inactive_listings"),
    })
    return m.select(*columns)


def mart_property_type(star: Star) -> DataFrame:
    """Per property type, room type, capacity and month: active rate, prices, hosts, superhost rate,
    rating, stays, revenue and changes. Type and activity come from the same scrape's dimension row."""
    this_scrape = (star.listing.groupBy("id")
                   .agg(F.max_by(F.struct("property_type", "room_type", "has_availability"), F.col("valid_from"))
                        .alias("d"))
                   .select("id", F.col("d.property_type").alias("property_type"), F.col("d.room_type").alias("room_type"),
                           F.col("d.has_availability").alias("active")))
    superhost = _ever(star.host, "host_id", "is_superhost", "superhost")
    rating = star.reviews.groupBy("id").agg(F.round(F.avg("review_scores_rating"), 2).alias("rating"))
    rows = (star.facts.join(this_scrape, "id", "left").join(superhost, "host_id", "left").join(rating, "id", "left")
            .withColumn("active", F.coalesce("active", F.lit(False)))
            .withColumn("superhost", F.coalesce("superhost", F.lit(False))))
    a = F.col("active")
    kinds = ["property_type", "room_type", "accommodates"]
    m = (_by_month_and_host(rows, kinds).groupBy(*kinds, "month_year", "__month")
         .agg(F.count_if(a).alias("total_active_listings"), F.count_if(~a).alias("total_inactive_listings"),
              *_price_measures(a),
              F.count_if("__host").alias("distinct_hosts"),
              F.count_if(F.col("__host") & F.col("superhost")).alias("__super"),
              F.round(F.avg(F.when(a, F.col("rating"))), 2).cast("double").alias("avg_review_scores_rating"),
              F.coalesce(F.sum(F.when(a, _stays())), F.lit(0)).cast("bigint").alias("total_stays"),
              F.sum(F.when(a, _revenue())).alias("__rev"),
              F.count(F.lit(1)).alias("__rows")))
    m = m.withColumn("avg_estimated_revenue_per_active_listing",
                     F.round(safe_divide(F.col("__rev"), F.col("total_active_listings")), 2).cast("double"))
    return _finish_mart(m, kinds, [
        "property_type", "room_type", "accommodates", "month_year", "active_listing_rate", "min_price", "max_price",
        "median_price", "avg_price", "distinct_hosts", "superhost_rate", "avg_review_scores_rating", "total_stays",
        "avg_estimated_revenue_per_active_listing", "pct_change_active_listings", "pct_change_inactive_listings"])


def mart_host_area(star: Star) -> DataFrame:
    """Per host area and month: distinct hosts, revenue of active listings and revenue per host.

    A host's listings with equal availability and price in a month count once (distinct tuples).
    """
    active = _ever(star.listing, "listing_id", "has_availability", "active")
    names = star.host_area.select("host_neighbourhood", F.col("lga_name").alias("host_neighbourhood_lga")).distinct()
    tuples = (star.facts.join(active, "listing_id", "left").withColumn("active", F.coalesce("active", F.lit(False)))
              .join(names, "host_neighbourhood", "left")
              .select("host_id", _month_year().alias("month_year"), F.trunc("scraped_date", "month").alias("__month"),
                      "availability_30", "price", "active", "host_neighbourhood_lga")
              .distinct())
    m = (tuples.groupBy("host_neighbourhood_lga", "month_year")
         .agg(F.count_distinct("host_id").alias("distinct_hosts"),
              F.coalesce(F.sum(F.when(F.col("active"), _revenue())), F.lit(0)).cast("decimal(20,2)")
              .alias("total_estimated_revenue")))
    return m.withColumn("estimated_revenue_per_host",
                        F.round(safe_divide(F.col("total_estimated_revenue"), F.col("distinct_hosts")), 2).cast("double"))


# ---------------------------------------------------------------------------------------------
# Questions
# ---------------------------------------------------------------------------------------------

def _area_revenue(mart: DataFrame) -> DataFrame:
    """Per mart area: the mean over its months of revenue per active listing, to 2 places."""
    return mart.groupBy("listing_neighbourhood").agg(
        F.round(F.avg("avg_estimated_revenue_per_active_listing"), 2).alias("revenue"))


def _open_area_codes(star: Star) -> DataFrame:
    return open_versions(star.listing_area).select(
        F.lower("listing_neighbourhood").alias("__name"), "lga_code", "lga_name").distinct()


def _census_key(code: Column) -> Column:
    return code.try_cast("int")


def top_bottom_demographics(mart: DataFrame, star: Star, k: int = 3) -> DataFrame:
    """The ``k`` best and worst areas by mean monthly revenue per active listing, with census
    demographics; an area in both lists appears twice, areas without census rows drop afterwards."""
    codes = _open_area_codes(star)
    rev = _area_revenue(mart)
    per = rev.join(codes, F.lower(rev["listing_neighbourhood"]) == codes["__name"]).select(
        "lga_code", "listing_neighbourhood", F.col("revenue").alias("avg_revenue_per_active_listing"))
    picked = top_bottom_k(per, "avg_revenue_per_active_listing", ["listing_neighbourhood", "lga_code"], k)
    med = star.medians.select("lga_code", "median_age", "average_persons_per_bedroom", "median_household_income",
                              "average_household_size").withColumnRenamed("lga_code", "__code")
    pop = star.population.select(F.col("lga_code").alias("__pcode"), "age_20_24_p", "age_25_34_p", "age_35_44_p",
                                 "age_45_54_p")
    out = (picked.join(med, _census_key(picked["lga_code"]) == med["__code"])
           .join(pop, _census_key(picked["lga_code"]) == pop["__pcode"]))
    return out.select("lga_code", "listing_neighbourhood", "avg_revenue_per_active_listing", "median_age",
                      "average_persons_per_bedroom", "median_household_income", "average_household_size",
                      "age_20_24_p", "age_25_34_p", "age_35_44_p", "age_45_54_p")               .orderBy(F.col("avg_revenue_per_active_listing").desc_nulls_last(), "listing_neighbourhood")


def age_vs_revenue(mart: DataFrame, star: Star) -> DataFrame:
    """Per area code with census data: summed area revenue beside the median age, lowest first."""
    codes = _open_area_codes(star)
    rev = _area_revenue(mart)
    per = rev.join(codes, F.lower(rev["listing_neighbourhood"]) == codes["__name"])
    agg = per.groupBy("lga_code").agg(F.round(F.sum("revenue"), 2).alias("avg_revenue_per_active_listing"))
    med = star.medians.select(F.col("lga_code").alias("__code"), "median_age")
    out = agg.join(med, _census_key(agg["lga_code"]) == med["__code"])
    return out.select("lga_code", "avg_revenue_per_active_listing", "median_age")               .orderBy(F.col("avg_revenue_per_active_listing").asc_nulls_last(), "lga_code")


def best_listing_type(star: Star, k: int = 5) -> DataFrame:
    """In the ``k`` areas with the highest mean revenue per active row, the (property type, room type,
    capacity) with the most stays."""
    this_scrape = (star.listing.groupBy("id")
                   .agg(F.max_by(F.struct("property_type", "room_type", "has_availability"), F.col("valid_from"))
                        .alias("d"))
                   .select("id", "d.*"))
    open_areas = open_versions(star.listing_area).select("listing_neighbourhood").distinct()
    # Both sides hold a row per scrape. The raw text compresses so well that the facts would pass for a small table.
    rows = (star.facts.join(this_scrape.hint("merge"), "id").filter(F.col("has_availability"))
            .join(open_areas, "listing_neighbourhood", "left_semi"))
    top = (rows.groupBy("listing_neighbourhood").agg(F.avg(_revenue()).alias("__rev"))
           .orderBy(F.col("__rev").desc_nulls_last(), "listing_neighbourhood").limit(k)
           .select("listing_neighbourhood"))
    combos = (rows.join(top, "listing_neighbourhood", "left_semi")
              .groupBy("listing_neighbourhood", "property_type", "room_type", "accommodates")
              .agg(F.sum(_stays()).cast("bigint").alias("total_stays")))
    order = [F.col("total_stays").desc_nulls_last(), F.col("property_type").asc_nulls_last(),
             F.col("room_type").asc_nulls_last(), F.col("accommodates").asc_nulls_last()]
    return top_n_per_group(combos, ["listing_neighbourhood"], order, 1)


def host_concentration(star: Star) -> DataFrame:
    """Among hosts with more than one distinct listing: hosts whose listings all lie in one area code
    and hosts spread over several. Each side is counted even when the other is 0."""
    open_codes = open_versions(star.listing_area).select("listing_neighbourhood", "lga_code").distinct()
    listing_codes = (star.listing.select("listing_id", "listing_neighbourhood").distinct()
                     .join(open_codes, "listing_neighbourhood").select("listing_id", "lga_code").distinct())
    pairs = star.facts.select("host_id", "listing_id").distinct().join(listing_codes, "listing_id")
    hosts = (pairs.groupBy("host_id").agg(F.count_distinct("listing_id").alias("n_listings"),
                                          F.count_distinct("lga_code").alias("n_codes"))
             .filter(F.col("n_listings") > 1))
    return hosts.agg(F.count_if(F.col("n_codes") == 1).alias("total_concentrated_hosts"),
                     F.count_if(F.col("n_codes") > 1).alias("total_distributed_hosts"))


def mortgage_coverage(mart: DataFrame, star: Star) -> DataFrame:
    """Per area code: single-listing (host, area) pairs and how many earn at least 12 times the median
    monthly mortgage, where a pair's revenue is its area's summed monthly revenue per active listing.

    "Single listing" means exactly one joined (dimension row, fact row) pair; the count is computed
    from per-listing counts on both sides, so no per-listing cross product is formed.
    """
    dim_counts = star.listing.groupBy("listing_id", "host_id", "listing_neighbourhood").agg(F.count(F.lit(1)).alias("nd"))
    fact_counts = star.facts.groupBy("listing_id").agg(F.count(F.lit(1)).alias("nf"))
    pairs = (dim_counts.join(fact_counts, "listing_id")
             .groupBy("host_id", "listing_neighbourhood").agg(F.sum(F.col("nd") * F.col("nf")).alias("n"))
             .filter(F.col("n") == 1))
    area_rev = mart.groupBy("listing_neighbourhood").agg(
        F.coalesce(F.sum("avg_estimated_revenue_per_active_listing"), F.lit(0.0)).alias("revenue"))
    codes = open_versions(star.listing_area).select("listing_neighbourhood", "lga_code", "lga_name").distinct()
    host_code = (pairs.join(area_rev, "listing_neighbourhood", "left").join(codes, "listing_neighbourhood")
                 .groupBy("host_id", "lga_code").agg(F.sum(F.coalesce("revenue", F.lit(0.0))).alias("revenue")))
    med = star.medians.select(F.col("lga_code").alias("__code"), "median_mortgage_repay")
    names = codes.groupBy("lga_code").agg(F.min("lga_name").alias("lga"))
    j = host_code.join(med, _census_key(host_code["lga_code"]) == med["__code"]).join(names, "lga_code", "left")
    out = j.groupBy("lga_code", "lga").agg(
        F.count(F.lit(1)).alias("total_hosts"),
        F.count_if(F.col("revenue") >= F.col("median_mortgage_repay") * 12).alias("hosts_that_can_cover"))
    return out.select("lga", "total_hosts", "hosts_that_can_cover",
                      F.round(safe_divide(F.col("hosts_that_can_cover") * 100.0, F.col("total_hosts")), 2)
                      .alias("percentage_can_cover"))


# ---------------------------------------------------------------------------------------------
# Query entry points: each takes the session and the folder of input tables.
# ---------------------------------------------------------------------------------------------

def rentals_bronze_listings(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_listings(read_table(spark, folder, "listing_scrapes"))


def rentals_silver_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every bronze scrape and save the silver listings table."""
    return save_table(silver_listings(rentals_bronze_listings(spark, folder)), "rentals_silver_listings")


def rentals_silver_host(spark: SparkSession, folder: str) -> DataFrame:
    inp = read_inputs(spark, folder)
    return silver_host(bronze_listings(inp.raw), inp.as_of)


def rentals_silver_listing_dim(spark: SparkSession, folder: str) -> DataFrame:
    inp = read_inputs(spark, folder)
    return silver_listing_dim(bronze_listings(inp.raw), inp.as_of)


def rentals_silver_host_area(spark: SparkSession, folder: str) -> DataFrame:
    inp = read_inputs(spark, folder)
    return silver_host_area(bronze_listings(inp.raw), inp.suburbs, inp.lgas, inp.as_of)


def rentals_silver_listing_area(spark: SparkSession, folder: str) -> DataFrame:
    inp = read_inputs(spark, folder)
    return silver_listing_area(bronze_listings(inp.raw), inp.lgas, inp.as_of)


def rentals_census_medians(spark: SparkSession, folder: str) -> DataFrame:
    return census_medians(read_table(spark, folder, "census_g02"))


def rentals_census_population(spark: SparkSession, folder: str) -> DataFrame:
    return census_population(read_table(spark, folder, "census_g01"))


def rentals_snapshot_host(spark: SparkSession, folder: str) -> DataFrame:
    inp = read_inputs(spark, folder)
    return save_table(history_host(inp.raw, inp.runs, inp.last_run), "rentals_snapshot_host")


def rentals_snapshot_listing(spark: SparkSession, folder: str) -> DataFrame:
    inp = read_inputs(spark, folder)
    return save_table(history_listing(inp.raw, inp.runs, inp.last_run), "rentals_snapshot_listing")


def rentals_snapshot_host_area(spark: SparkSession, folder: str) -> DataFrame:
    inp = read_inputs(spark, folder)
    return save_table(history_host_area(inp.raw, inp.runs, inp.suburbs, inp.lgas, inp.last_run), "rentals_snapshot_host_area")


def rentals_snapshot_listing_area(spark: SparkSession, folder: str) -> DataFrame:
    inp = read_inputs(spark, folder)
    return save_table(history_listing_area(inp.raw, inp.runs, inp.lgas, inp.last_run), "rentals_snapshot_listing_area")


def rentals_dim_host(spark: SparkSession, folder: str) -> DataFrame:
    return dim_host(rentals_snapshot_host(spark, folder))


def rentals_dim_listing(spark: SparkSession, folder: str) -> DataFrame:
    return dim_listing(rentals_snapshot_listing(spark, folder))


def rentals_dim_host_area(spark: SparkSession, folder: str) -> DataFrame:
    return dim_area(rentals_snapshot_host_area(spark, folder), "host_neighbourhood")


def rentals_dim_listing_area(spark: SparkSession, folder: str) -> DataFrame:
    return dim_area(rentals_snapshot_listing_area(spark, folder), "listing_neighbourhood")


def rentals_fact_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the listing fact's keys against the dimensions and save the fact table."""
    return save_table(build_star(read_inputs(spark, folder)).facts, "rentals_fact_listing")


def rentals_fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the review fact's keys against the dimensions and save the fact table."""
    return save_table(build_star(read_inputs(spark, folder)).reviews, "rentals_fact_reviews")


def rentals_mart_listing_area(spark: SparkSession, folder: str) -> DataFrame:
    """The listing-area mart, published as the view ``rentals_mart_listing_area``."""
    mart = mart_listing_area(build_star(read_inputs(spark, folder), dims=("host", "listing", "listing_area")))
    mart.createOrReplaceTempView("rentals_mart_listing_area")
    return mart


def rentals_mart_property_type(spark: SparkSession, folder: str) -> DataFrame:
    mart = mart_property_type(build_star(read_inputs(spark, folder), dims=("host", "listing")))
    mart.createOrReplaceTempView("rentals_mart_property_type")
    return mart


def rentals_mart_host_area(spark: SparkSession, folder: str) -> DataFrame:
    mart = mart_host_area(build_star(read_inputs(spark, folder), dims=("host", "listing", "host_area")))
    mart.createOrReplaceTempView("rentals_mart_host_area")
    return mart


def rentals_top_bottom_demographics(spark: SparkSession, folder: str) -> DataFrame:
    star = build_star(read_inputs(spark, folder), dims=("host", "listing", "listing_area"))
    # Both ends of the ranking read the mart, so it is saved first.
    return top_bottom_demographics(save_table(mart_listing_area(star), "rentals_mart_listing_area"), star)


def rentals_age_vs_revenue(spark: SparkSession, folder: str) -> DataFrame:
    star = build_star(read_inputs(spark, folder), dims=("host", "listing", "listing_area"))
    return age_vs_revenue(mart_listing_area(star), star)


def rentals_best_listing_type(spark: SparkSession, folder: str) -> DataFrame:
    return best_listing_type(build_star(read_inputs(spark, folder), dims=("listing", "listing_area")))


def rentals_host_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return host_concentration(build_star(read_inputs(spark, folder), dims=("host", "listing", "listing_area")))


def rentals_mortgage_coverage(spark: SparkSession, folder: str) -> DataFrame:
    star = build_star(read_inputs(spark, folder), dims=("host", "listing", "listing_area"))
    return mortgage_coverage(mart_listing_area(star), star)
