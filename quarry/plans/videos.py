"""Trending videos: load per-country trending rows and category files, repair and deduplicate them,
and answer the video reports.

Raw trending rows arrive as text, one row per line of a per-country CSV file; the country is the
part of the file name before the first ``_``. Category files hold one JSON document per country
with an ``items`` array of (id, title). Cleaning fills missing category titles by id, removes rows
whose id was corrupted to ``#NAME?`` and keeps one row per (video, country, trending date).

Deduplication is an aggregation (the maximum of a struct ordered by the keep-rules), not a window,
so a hot group is pre-aggregated on the map side before the shuffle instead of landing whole in one
task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.scalar import digits_to_long, null_if_token, safe_divide
from quarry.operators.history import backfill_from_lookup, delete_where
from quarry.operators.relational import top_n_per_group
from quarry.sources.tables import read_table, save_table

log = logging.getLogger(__name__)

CORRUPT_ID = "#NAME?"

# Raw trending fields, in file order.
TRENDING_FIELDS = ["video_id", "title", "published_at", "channel_id", "channel_title", "categoryid",
                   "trending_date", "view_count", "likes", "dislikes", "comment_count"]
COUNT_FIELDS = ["view_count", "likes", "dislikes", "comment_count"]

# Columns of the loaded and cleaned videos tables, in order.
VIDEO_COLUMNS = ["id", "video_id", "title", "published_at", "channel_id", "channel_title", "categoryid",
                 "category_title", "trending_date", "view_count", "likes", "dislikes", "comment_count", "country"]
GROUP_KEYS = ["video_id", "country", "trending_date"]

# Category titles left out of the engagement score by default.
ENGAGEMENT_EXCLUDED = ("Music", "Entertainment")

TRENDING_CSV_SCHEMA = StructType([StructField(c, StringType()) for c in TRENDING_FIELDS])


def country_of(file_name: Column) -> Column:
    """The country code: the file's base name up to the first ``_``."""
    return F.split_part(file_name, F.lit("_"), F.lit(1))


def _iso_date(c: Column) -> Column:
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


# ---------------------------------------------------------------------------------------------
# Sources
# ---------------------------------------------------------------------------------------------

def read_trending_csv(spark: SparkSession, folder: str, multiline: bool = True) -> DataFrame:
    """Read every ``.csv`` file of a mixed folder by position, skipping each header line.

    Fields may be quoted with doubled quotes inside and may span lines (``multiline``; a
    multi-line file cannot be split, so large plain files can switch it off). Adds ``file_name``
    and ``source_row`` (file and position; a multi-line file is one partition, so positions repeat
    across runs) for row ids.
    """
    df = (spark.read.schema(TRENDING_CSV_SCHEMA)
          .option("header", True).option("escape", '"').option("multiLine", multiline)
          .option("pathGlobFilter", "*.csv").option("nullValue", None).option("emptyValue", "")
          .csv(folder))
    return df.select(*TRENDING_FIELDS, F.col("_metadata.file_name").alias("file_name"),
                     F.concat_ws(":", "_metadata.file_name", F.monotonically_increasing_id().cast("string")).alias("source_row"))


def read_categories_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``.json`` category document of a folder, one row per file, with ``file_name``."""
    schema = ("kind string, etag string, items array<struct<kind string, etag string, id string, "
              "snippet struct<title string, assignable boolean, channelId string>>>")
    df = (spark.read.schema(schema).option("multiLine", True).option("pathGlobFilter", "*.json").json(folder))
    return df.select(F.col("_metadata.file_name").alias("file_name"), "kind", "etag", "items")


def trending_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw trending table with ``source_row``: the stored file, by its path within the table, and
    the row's position in it, unique per row and stable across runs."""
    df = read_table(spark, folder, "trending_videos")
    return df.select(*TRENDING_FIELDS, "file_name",
                     F.concat_ws(":", F.regexp_extract(F.col("_metadata.file_path"), r"trending_videos\.parquet.*$", 0),
                                 F.col("_metadata.row_index").cast("string")).alias("source_row"))


# ---------------------------------------------------------------------------------------------
# Load
# ---------------------------------------------------------------------------------------------

def categories_flat(categories: DataFrame) -> DataFrame:
    """One row per element of each file's ``items`` (none for an empty or NULL array)."""
    return (categories
            .select(country_of(F.col("file_name")).alias("country"), F.explode("items").alias("item"))
            .select("country", F.col("item.id").alias("categoryid"), F.col("item.snippet.title").alias("category_title")))


def type_trending(raw: DataFrame) -> DataFrame:
    """Map null tokens to NULL, cut both time fields to dates, read counters as whole numbers and take
    the country from the file name. ``source_row`` becomes the row id."""
    f = {c: null_if_token(F.col(c)) for c in TRENDING_FIELDS}
    typed = {
        "id": F.col("source_row"),
        "video_id": f["video_id"], "title": f["title"], "published_at": _iso_date(f["published_at"]),
        "channel_id": f["channel_id"], "channel_title": f["channel_title"], "categoryid": f["categoryid"],
        "trending_date": _iso_date(f["trending_date"]),
        **{c: digits_to_long(f[c]) for c in COUNT_FIELDS},
        "country": country_of(F.col("file_name")),
    }
    return raw.select(*[v.alias(k) for k, v in typed.items()])


def attach_titles(videos: DataFrame, flat: DataFrame) -> DataFrame:
    """Left-join the category title of the same id in the same country's file. The categories are
    first reduced to one title per (country, id), so the video row count never changes; the video
    keeps its own category id, matched or not."""
    titles = (flat.where(F.col("categoryid").isNotNull())
              .groupBy("country", "categoryid").agg(F.min("category_title").alias("category_title")))
    joined = videos.join(titles, ["country", "categoryid"], "left")
    return joined.select(*VIDEO_COLUMNS)


def load_videos(trending_raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Typed trending rows with category titles and a row id; repeats and corrupt ids stay."""
    return attach_titles(type_trending(trending_raw), categories_flat(categories))


def loaded_videos(spark: SparkSession, folder: str) -> DataFrame:
    return load_videos(trending_table(spark, folder), read_table(spark, folder, "video_categories"))


# ---------------------------------------------------------------------------------------------
# Category checks
# ---------------------------------------------------------------------------------------------

def ambiguous_categories(flat: DataFrame) -> DataFrame:
    """Title–id pairs of titles that carry two or more distinct ids over all countries."""
    pairs = flat.where(F.col("category_title").isNotNull() & F.col("categoryid").isNotNull()) \
                .select("category_title", "categoryid").distinct()
    w = Window.partitionBy("category_title")
    return (pairs.withColumn("id_count", F.count(F.lit(1)).over(w))
                 .filter(F.col("id_count") >= 2))


def single_country_categories(flat: DataFrame) -> DataFrame:
    """Titles defined in exactly one country's file, with that country."""
    return (flat.where(F.col("category_title").isNotNull())
            .groupBy("category_title")
            .agg(F.count_distinct("country").alias("n"), F.min("country").alias("country"))
            .filter(F.col("n") == 1).select("category_title", "country"))


def category_counts(flat: DataFrame) -> DataFrame:
    """Distinct non-NULL titles and distinct (title, id) pairs."""
    return flat.agg(F.count_distinct("category_title").alias("unique_titles"),
                    F.count_distinct("category_title", "categoryid").alias("unique_pairs"))


def missing_categories(videos: DataFrame) -> DataFrame:
    """Category ids of rows without a title, with their row counts."""
    return videos.where(F.col("category_title").isNull()).groupBy("categoryid").agg(F.count(F.lit(1)).alias("rows"))


def missing_channel(videos: DataFrame) -> DataFrame:
    """Rows with no channel title."""
    return videos.where(F.col("channel_title").isNull()).select("video_id", "title", "country", "trending_date")


# ---------------------------------------------------------------------------------------------
# Repairs
# ---------------------------------------------------------------------------------------------

def backfill_titles(videos: DataFrame, flat: DataFrame) -> DataFrame:
    """Fill a NULL category title with the title of its id from any country (the smallest by code
    point when an id has several). Present titles never change; the row count is unchanged."""
    return backfill_from_lookup(videos, flat, "categoryid", "category_title")


def still_missing(videos: DataFrame) -> DataFrame:
    return videos.where(F.col("category_title").isNull()).groupBy("categoryid") \
                 .agg(F.count(F.lit(1)).alias("still_missing"))


def is_corrupt(c: Column | None = None) -> Column:
    c = F.col("video_id") if c is None else c
    return F.coalesce(c == F.lit(CORRUPT_ID), F.lit(False))


def drop_corrupt(videos: DataFrame) -> DataFrame:
    """Remove rows whose id is exactly ``#NAME?``; NULL ids stay."""
    return delete_where(videos, F.col("video_id") == F.lit(CORRUPT_ID))


def corrupt_counts(videos: DataFrame) -> DataFrame:
    return videos.agg(F.count_if(is_corrupt()).alias("corrupt_rows"),
                      F.count_if(~is_corrupt()).alias("remaining_rows"))


def keep_order(columns: list[str]) -> list[str]:
    """The columns whose greatest values, compared in turn, are the row to keep per (video, country, day): highest view count,
    then latest publish date, greatest title, likes and comment count (NULL lowest everywhere); the
    remaining columns, ending with the row id, only make the choice repeatable."""
    first = ["view_count", "published_at", "title", "likes", "comment_count"]
    rest = [c for c in columns if c not in first and c not in GROUP_KEYS and c != "id"]
    tail = ["id"] if "id" in columns else []
    return first + rest + tail


def deduplicate(videos: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (video_id, country, trending_date), NULL ids forming one group: the best-counted
    row. A grouped maximum, so partial aggregation shrinks hot groups before the shuffle.

    With ``columns`` only those are returned, and the comparison stops at the last one of them: later
    columns cannot change its values, so they are neither read nor shuffled."""
    columns = columns or videos.columns
    order = keep_order(videos.columns)
    order = order[:max((order.index(c) + 1 for c in columns if c in order), default=1)]
    best = videos.groupBy(*GROUP_KEYS).agg(F.max(F.struct(*order)).alias("__k"))
    return best.select(*GROUP_KEYS, "__k.*").select(*columns)


def duplicates(videos: DataFrame) -> DataFrame:
    """Every row except the kept one of its group, without the id column."""
    best_first = Window.partitionBy(*GROUP_KEYS).orderBy(F.struct(*keep_order(videos.columns)).desc())
    return videos.withColumn("__place", F.row_number().over(best_first)).filter("__place > 1").drop("__place", "id")


def clean_videos(loaded: DataFrame, flat: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill titles, drop corrupt ids and keep one row per (video, country, trending date)."""
    return deduplicate(drop_corrupt(backfill_titles(loaded, flat)), columns)


def cleaned_videos(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The cleaned videos (lazy; nothing is written), or only the ``columns`` that a report reads."""
    flat = categories_flat(read_table(spark, folder, "video_categories"))
    return clean_videos(load_videos(trending_table(spark, folder), read_table(spark, folder, "video_categories")), flat, columns)


def run_cleaning(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, dict]:
    """The whole cleaning as saved tables: the filled table, the duplicates side table and the final
    table, with row counts before and after each step."""
    flat = categories_flat(read_table(spark, folder, "video_categories"))
    loaded = save_table(loaded_videos(spark, folder), "videos_loaded")
    filled = save_table(backfill_titles(loaded, flat), "videos_filled")
    valid = drop_corrupt(filled)
    surplus = save_table(duplicates(valid), "videos_duplicates")
    final = save_table(deduplicate(valid), "videos_final")
    counts = {"loaded": loaded.count(), "filled": filled.count(), "without_corrupt": valid.count(),
              "surplus": surplus.count(), "final": final.count()}
    log.info("video cleaning row counts: %s", counts)
    return final, surplus, counts


# ---------------------------------------------------------------------------------------------
# Reports over the cleaned videos
# ---------------------------------------------------------------------------------------------

def top_viewed(videos: DataFrame, category: str = "Gaming", date: str = "2024-04-01", n: int = 3) -> DataFrame:
    """The ``n`` most viewed rows per country for one category on one trending date."""
    df = videos.filter((F.col("category_title") == category) & (F.col("trending_date") == F.lit(date).cast("date")))
    order = [F.col("view_count").desc_nulls_last(), F.col("title").asc_nulls_last(), F.col("video_id").asc_nulls_last()]
    out = top_n_per_group(df, ["country"], order, n, rank_col="rk")
    return out.select("country", "title", "channel_title", "view_count", F.col("rk").cast("int"))


def keyword_counts(videos: DataFrame, keyword: str = "BTS") -> DataFrame:
    """Distinct videos per country whose title contains ``keyword`` in any letter case."""
    hit = F.lower(F.col("title")).contains(keyword.lower())
    return (videos.filter(hit).groupBy("country").agg(F.count_distinct("video_id").alias("ct"))
                  .filter(F.col("ct") >= 1).orderBy(F.col("ct").desc(), "country"))


def likes_ratio(likes: str, views: str) -> Column:
    """``100 * likes / views`` cut toward zero to 2 decimals, computed with integer division so it is
    exact (2/3 gives 66.66, 29/100 gives 29.00); NULL for 0 or NULL views or NULL likes."""
    hundredths = F.expr(f"CASE WHEN {views} > 0 THEN (cast({likes} as decimal(20,0)) * 10000) div {views} END")
    return (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(12,2)")


def monthly_leaders(videos: DataFrame, year: int = 2024) -> DataFrame:
    """The most viewed row per country and month of ``year``, with its likes-to-views percentage."""
    d = F.col("trending_date")
    df = videos.filter((d >= F.lit(f"{year}-01-01").cast("date")) & (d < F.lit(f"{year + 1}-01-01").cast("date")))
    df = df.withColumn("year_month", F.date_format(d, "yyyy-MM"))
    order = [F.col("view_count").desc_nulls_last(), F.col("title").asc_nulls_last(), F.col("video_id").asc_nulls_last()]
    top = top_n_per_group(df, ["country", "year_month"], order, 1)
    return top.select("country", "year_month", "title", "view_count",
                      likes_ratio("likes", "view_count").alias("likes_ratio"))


def dominant_category(videos: DataFrame, from_year: int = 2022) -> DataFrame:
    """Per country, the category with most distinct videos since ``from_year`` and its share of the
    country's distinct videos (a video in several categories counts in each)."""
    df = videos.filter(F.col("trending_date") >= F.lit(f"{from_year}-01-01").cast("date"))
    per_cat = df.groupBy("country", "category_title").agg(F.count_distinct("video_id").alias("total_category_video"))
    per_country = df.groupBy("country").agg(F.count_distinct("video_id").alias("total_country_video"))
    order = [F.col("total_category_video").desc(), F.col("category_title").asc_nulls_last()]
    best = top_n_per_group(per_cat, ["country"], order, 1)
    out = best.join(per_country, "country")
    return out.select("country", "category_title", "total_category_video", "total_country_video",
                      F.round(safe_divide(F.col("total_category_video") * 100.0, F.col("total_country_video")), 2)
                      .alias("percentage"))


def channel_ranking(videos: DataFrame) -> DataFrame:
    """Distinct videos per channel title, most productive first, every channel included."""
    return (videos.groupBy("channel_title").agg(F.count_distinct("video_id").alias("n_unique"))
                  .orderBy(F.col("n_unique").desc(), F.col("channel_title").asc_nulls_last()))


def _lag_days() -> Column:
    return F.datediff(F.col("trending_date"), F.col("published_at"))


def lag_by(videos: DataFrame, key: str) -> DataFrame:
    """Mean whole days from publishing to trending per ``key``; rows with a NULL date are skipped."""
    df = videos.select(key, _lag_days().alias("lag")).filter(F.col("lag").isNotNull())
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.avg("lag").alias("avg_lag_days"))


def engagement_scores(videos: DataFrame, exclude=ENGAGEMENT_EXCLUDED) -> DataFrame:
    """Per country and category: mean(likes + comments) / mean(lag days); NULL at zero or missing lag."""
    df = videos.filter(F.col("category_title").isNotNull() & ~F.col("category_title").isin(list(exclude)))
    return (df.groupBy("country", "category_title")
              .agg(F.avg(F.col("likes") + F.col("comment_count")).alias("eng"), F.avg(_lag_days()).alias("lag"))
              .select("country", "category_title",
                      safe_divide(F.col("eng"), F.col("lag")).alias("engagement_score")))


def engagement_score(videos: DataFrame, exclude=ENGAGEMENT_EXCLUDED) -> DataFrame:
    """Per category: countries with a score, and the sum of their scores."""
    s = engagement_scores(videos, exclude).filter(F.col("engagement_score").isNotNull())
    return s.groupBy("category_title").agg(F.count(F.lit(1)).alias("countries"),
                                           F.sum("engagement_score").alias("engagement_score"))


def top_engagement(videos: DataFrame, exclude=ENGAGEMENT_EXCLUDED, n: int = 2) -> DataFrame:
    """Per country, the ``n`` categories with the highest score, ties by title."""
    s = engagement_scores(videos, exclude).filter(F.col("engagement_score").isNotNull())
    order = [F.col("engagement_score").desc(), F.col("category_title").asc()]
    out = top_n_per_group(s, ["country"], order, n, rank_col="rk")
    return out.select("country", F.col("rk").cast("int"), "category_title", "engagement_score")


def trending_spells(videos: DataFrame) -> DataFrame:
    """Runs of consecutive trending days per video and country: first and last day, length, peak views and views gained.

    Days that follow each other without a gap lie equally far from their place in the order, which names their spell.
    """
    in_order = Window.partitionBy("video_id", "country").orderBy("trending_date")
    days = (videos.filter(F.col("video_id").isNotNull() & F.col("trending_date").isNotNull())
            .withColumn("spell", F.date_sub("trending_date", F.row_number().over(in_order))))
    first, last = F.min_by("view_count", "trending_date"), F.max_by("view_count", "trending_date")
    return (days.groupBy("video_id", "country", "spell")
            .agg(F.min("trending_date").alias("first_day"), F.max("trending_date").alias("last_day"), F.count("*").alias("days"),
                 F.max("view_count").alias("peak_views"), (last - first).alias("views_gained"))
            .drop("spell"))


def country_spread(videos: DataFrame) -> DataFrame:
    """For each ordered pair of countries with a video in common: in how many videos the first leads, and by how many days.

    A video's starts are brought together in one row, at most one per country, before pairs are made.
    """
    starts = (videos.filter(F.col("video_id").isNotNull() & F.col("trending_date").isNotNull())
              .groupBy("video_id", "country").agg(F.min("trending_date").alias("start"))
              .groupBy("video_id").agg(F.collect_list(F.struct("country", "start")).alias("starts")).filter(F.size("starts") > 1))
    pairs = (starts.select("starts", F.explode("starts").alias("a")).select("a", F.explode("starts").alias("b"))
             .filter("a.country <> b.country").select(F.col("a.country").alias("leader"), F.col("b.country").alias("follower"),
                                                      F.datediff("b.start", "a.start").alias("lead")))
    return pairs.groupBy("leader", "follower").agg(
        F.count("*").alias("shared_videos"), F.count_if(F.col("lead") > 0).alias("led_videos"),
        F.count_if(F.col("lead") == 0).alias("same_day_videos"),
        F.round(F.avg(F.when(F.col("lead") > 0, F.col("lead"))), 2).alias("mean_lead_days"))


# ---------------------------------------------------------------------------------------------
# Query entry points: each takes the session and the folder of input tables.
# ---------------------------------------------------------------------------------------------

ENGAGEMENT_COLUMNS = ("country", "category_title", "trending_date", "published_at", "likes", "comment_count")


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return categories_flat(read_table(spark, folder, "video_categories"))


def videos_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load, type and title the trending rows and save the combined table."""
    return save_table(loaded_videos(spark, folder), "videos_loaded")


def videos_categories_flat(spark: SparkSession, folder: str) -> DataFrame:
    return _flat(spark, folder)


def videos_ambiguous_categories(spark: SparkSession, folder: str) -> DataFrame:
    return ambiguous_categories(_flat(spark, folder))


def videos_single_country_categories(spark: SparkSession, folder: str) -> DataFrame:
    return single_country_categories(_flat(spark, folder))


def videos_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return category_counts(_flat(spark, folder))


def videos_missing_categories(spark: SparkSession, folder: str) -> DataFrame:
    return missing_categories(loaded_videos(spark, folder))


def videos_backfill_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Fill titles by id, save the filled table and count the rows still without a title."""
    filled = save_table(backfill_titles(loaded_videos(spark, folder), _flat(spark, folder)), "videos_filled")
    return still_missing(filled)


def videos_missing_channel(spark: SparkSession, folder: str) -> DataFrame:
    return missing_channel(loaded_videos(spark, folder))


def videos_corrupt_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Save the videos without the corrupt rows and count both kinds."""
    loaded = loaded_videos(spark, folder)
    save_table(drop_corrupt(loaded), "videos_without_corrupt")
    return corrupt_counts(loaded)


def videos_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows per (video, country, day), saved as the duplicates side table."""
    valid = drop_corrupt(backfill_titles(loaded_videos(spark, folder), _flat(spark, folder)))
    return save_table(duplicates(valid), "videos_duplicates")


def videos_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole cleaning and return the saved final table."""
    return run_cleaning(spark, folder)[0]


def videos_top_viewed(spark: SparkSession, folder: str) -> DataFrame:
    return top_viewed(cleaned_videos(spark, folder, "video_id", "country", "trending_date", "category_title", "title", "channel_title",
                                     "view_count"))


def videos_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_counts(cleaned_videos(spark, folder, "video_id", "country", "title"))


def videos_monthly_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_leaders(cleaned_videos(spark, folder, "video_id", "country", "trending_date", "title", "view_count", "likes"))


def videos_dominant_category(spark: SparkSession, folder: str) -> DataFrame:
    return dominant_category(cleaned_videos(spark, folder, "video_id", "country", "trending_date", "category_title"))


def videos_channel_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return channel_ranking(cleaned_videos(spark, folder, "video_id", "channel_title"))


def videos_lag_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return lag_by(cleaned_videos(spark, folder, "category_title", "trending_date", "published_at"), "category_title")


def videos_lag_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return lag_by(cleaned_videos(spark, folder, "country", "trending_date", "published_at"), "country")


def videos_engagement_score(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_score(cleaned_videos(spark, folder, *ENGAGEMENT_COLUMNS))


def videos_top_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return top_engagement(cleaned_videos(spark, folder, *ENGAGEMENT_COLUMNS))


def videos_trending_spells(spark: SparkSession, folder: str) -> DataFrame:
    return trending_spells(cleaned_videos(spark, folder, *GROUP_KEYS, "view_count"))


def videos_country_spread(spark: SparkSession, folder: str) -> DataFrame:
    return country_spread(cleaned_videos(spark, folder, *GROUP_KEYS))


def videos_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load all raw CSV and JSON files of one folder, clean the videos and save the final table, without a row id."""
    categories = read_categories_json(spark, folder)
    loaded = load_videos(read_trending_csv(spark, folder), categories)
    columns = [c for c in VIDEO_COLUMNS if c != "id"]
    return save_table(clean_videos(loaded, categories_flat(categories), columns), "videos_from_files")
