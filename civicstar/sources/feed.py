"""Feed responses: metadata catalog, paging plan, page inventory and parsing.

A feed page is a JSON document with a ``features`` array of ``{attributes,
geometry}`` objects. Pages are parsed on the executors with Spark's JSON reader
and a declared schema; attribute names match case-sensitively and extra
attributes are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar import schemas
from civicstar.functions.calendar import epoch_ms_to_timestamp, yyyymmdd


def feed_catalog(feed_meta: DataFrame) -> DataFrame:
    """Newest complete metadata document per yearly dataset.

    Error documents (NULL page size or edit mark) are skipped. The per-year pick is
    a ``max`` over a struct, aggregated map-side before the shuffle.
    """
    good = (feed_meta
            .select("dataset_year", "fetched_at", "maxRecordCount",
                    F.col("editingInfo.dataLastEditDate").alias("mark"))
            .where(F.col("maxRecordCount").isNotNull() & F.col("mark").isNotNull()
                   & F.col("dataset_year").isNotNull()))
    latest = good.groupBy("dataset_year").agg(
        F.max(F.struct("fetched_at", "maxRecordCount", "mark")).alias("m"))
    return latest.select(
        "dataset_year",
        F.col("m.maxRecordCount").alias("max_record_count"),
        F.col("m.mark").alias("data_last_edit_date"),
        F.col("m.fetched_at").alias("fetched_at"))


def page_offsets(requests: DataFrame, year: str, count: str, page_size: str) -> DataFrame:
    """One row per paging offset 0, n, 2n, ... strictly below ``count``.

    Rows with a zero, negative or NULL count or page size produce no offsets.
    """
    usable = requests.where((F.col(count) > 0) & (F.col(page_size) > 0))
    return usable.withColumn(
        "result_offset",
        F.explode(F.sequence(F.lit(0).cast("bigint"), (F.col(count) - 1).cast("bigint"),
                             F.col(page_size).cast("bigint"))))


def feature_count(body: Column) -> Column:
    """Length of the ``features`` array of a body that is one JSON object, else NULL.

    The body is parsed as the only element of an array, so that a truncated body or
    text after the object makes it invalid.
    """
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")),
                         "array<struct<features:array<string>>>", {"mode": "PERMISSIVE"})
    features = F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0))["features"])
    return F.when(features.isNotNull(), F.size(features)).cast("bigint")


def page_inventory(pages: DataFrame) -> DataFrame:
    """Valid flag, feature count and supersession of every fetched page.

    A page is superseded when a later valid page exists for the same dataset year
    and offset. Computed with one aggregation and a join on (year, offset) rather
    than a window, so a hot (year, offset) is reduced map-side.
    """
    inv = pages.select("page_id", "dataset_year", "result_offset", "fetched_at",
                       feature_count(F.col("body")).alias("feature_count"))
    inv = inv.withColumn("valid", F.col("feature_count").isNotNull())
    latest_valid = (inv.where("valid")
                    .groupBy("dataset_year", "result_offset")
                    .agg(F.max("fetched_at").alias("latest_valid_at")))
    joined = inv.join(latest_valid, ["dataset_year", "result_offset"], "left")
    return joined.select(
        "page_id", "dataset_year", "result_offset", "fetched_at", "valid", "feature_count",
        F.coalesce(F.col("latest_valid_at") > F.col("fetched_at"), F.lit(False))
        .alias("superseded"))


def parse_pages(pages: DataFrame, fail_fast: bool = True) -> DataFrame:
    """Parse bodies of valid pages into a ``features`` array of structs.

    Invalid pages are dropped here (see :func:`quarantined_pages`). With
    ``fail_fast`` a value that does not fit its declared type fails the job
    instead of silently becoming NULL.
    """
    options = {"mode": "FAILFAST"} if fail_fast else {}
    valid = pages.where(feature_count(F.col("body")).isNotNull())
    return valid.withColumn(
        "parsed", F.from_json(F.col("body"), schemas.PAGE_BODY_SCHEMA, options))


def fetch_summary(pages: DataFrame) -> DataFrame:
    """Per dataset year: features received, and offsets at which a valid page is missing.

    A valid page is missing at an offset where every fetched page failed, and also where a
    page ends that says more features follow and no valid page starts there. Of the valid
    pages of one offset, the last one fetched says where the next page starts.
    """
    seen = pages.select(
        "dataset_year", "result_offset", feature_count(F.col("body")).alias("features"),
        F.struct("fetched_at", "page_id", feature_count(F.col("body")).alias("features"),
                 F.coalesce(F.get_json_object("body", "$.exceededTransferLimit") == "true", F.lit(False)).alias("more"))
        .alias("page"))
    valid = F.col("features").isNotNull()
    offsets = seen.groupBy("dataset_year", "result_offset").agg(
        F.max(valid).alias("valid"), F.sum("features").alias("received"),
        F.max(F.when(valid, F.col("page"))).alias("last"))
    follows = F.when(F.col("last.more"), F.col("result_offset") + F.col("last.features"))
    needed = offsets.select("dataset_year", "valid", "received", F.explode(F.array(
        F.struct("result_offset", F.lit(True).alias("own")),
        F.struct(follows.alias("result_offset"), F.lit(False).alias("own")))).alias("at"))
    found = needed.where("at.result_offset IS NOT NULL").groupBy("dataset_year", "at.result_offset").agg(
        F.max(F.col("valid") & F.col("at.own")).alias("valid"),
        F.sum(F.when(F.col("at.own"), F.col("received"))).alias("received"))
    return found.groupBy("dataset_year").agg(
        F.coalesce(F.sum("received"), F.lit(0)).alias("received_rows"),
        F.count_if(~F.col("valid")).alias("missing_pages"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """The valid page of each dataset year and offset that was fetched last, then with the greatest id."""
    best = pages.where(feature_count(F.col("body")).isNotNull()).groupBy("dataset_year", "result_offset").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("best"))
    return pages.join(best.select(F.col("best.page_id").alias("page_id"), F.col("best.fetched_at").alias("fetched_at")),
                      ["page_id", "fetched_at"], "left_semi")


def received_records(pages: DataFrame) -> DataFrame:
    """(dataset_year, received_rows): different records on the latest valid pages.

    Paging has no fixed order, so a record can come twice in place of one that never comes.
    Features with one OBJECTID are one record; one without it is its own.
    """
    ids = flatten_features(latest_pages(pages)).groupBy("dataset_year", "OBJECTID").agg(F.count("*").alias("n"))
    return ids.groupBy("dataset_year").agg(
        F.sum(F.when(F.col("OBJECTID").isNull(), F.col("n")).otherwise(1)).alias("received_rows"))


def field_audit(pages: DataFrame) -> DataFrame:
    """Fields that each dataset year's features have, against those that a load reads.

    Returns per ``dataset_year`` and ``field`` (as in ``attributes.CASEID``): the year's
    ``features``, those where the field is ``present``, those where it is null, the JSON
    ``value_types`` of its other values, and ``status``: 'ok', 'missing' (expected, but on no
    feature) or 'new' (not expected). A renamed field is one missing and one new.
    """
    valid = pages.where(feature_count(F.col("body")).isNotNull())
    features = valid.select("dataset_year", F.explode(F.from_json("body", "features array<string>")["features"]).alias("feature"))
    feature, none = F.try_parse_json("feature"), F.map_from_arrays(F.array(), F.array()).cast("map<string,variant>")

    def members(part: str) -> Column:
        held = F.coalesce(F.try_variant_get(feature, f"$.{part}", "map<string,variant>"), none)
        return F.transform(F.map_entries(held), lambda e: F.struct(
            F.concat(F.lit(f"{part}."), e["key"]).alias("field"),
            F.coalesce(F.schema_of_variant(e["value"]), F.lit("VOID")).alias("type")))

    # The nameless field stands for the feature itself.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("VOID").alias("type")))
    kind = F.col("type")
    name = (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean").when(kind != "VOID", "number"))
    counted = (features.select("dataset_year", F.inline(F.concat(itself, members("attributes"), members("geometry"))))
               .groupBy("dataset_year", "field").agg(F.count("*").alias("present"), F.count_if(kind == "VOID").alias("nulls"),
                                                     F.sort_array(F.collect_set(name)).alias("value_types")))
    expected = [f"{part.name}.{field.name}" for part in schemas.FEATURE_SCHEMA for field in part.dataType]
    years = counted.where("field IS NULL").select("dataset_year", F.col("present").alias("features"))
    known = years.select("dataset_year", F.explode(F.lit(expected)).alias("field"), F.lit(True).alias("expected"))
    fields = known.join(counted.where("field IS NOT NULL"), ["dataset_year", "field"], "full")
    return fields.join(years, "dataset_year").select(
        "dataset_year", "field", "features", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("present", "nulls")),
        F.coalesce("value_types", F.array().cast("array<string>")).alias("value_types"),
        F.when(F.col("expected").isNull(), "new").when(F.col("present").isNull(), "missing").otherwise("ok").alias("status"))


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body holds no ``features`` array (error responses, junk)."""
    return (pages.where(feature_count(F.col("body")).isNull())
            .select("page_id", "dataset_year", "result_offset", "fetched_at", "body"))


def flatten_features(pages: DataFrame, fail_fast: bool = True) -> DataFrame:
    """One row per feature, under the feed's own field names (times in epoch ms)."""
    parsed = parse_pages(pages, fail_fast)
    exploded = parsed.select(
        "page_id", "dataset_year", "fetched_at",
        F.posexplode(F.col("parsed.features")).alias("feature_index", "feature"))
    attrs = [F.col(f"feature.attributes.{name}").alias(name)
             for name, _ in schemas.FEED_ATTRIBUTES]
    return exploded.select(
        "page_id", "dataset_year", "fetched_at",
        F.col("feature_index").cast("bigint").alias("feature_index"), *attrs,
        F.col("feature.geometry.x").alias("geometry_x"),
        F.col("feature.geometry.y").alias("geometry_y"))


FLAT_COLUMNS = ["page_id", "feature_index", "CASEID", "OBJECTID", "SUBJECTNAME",
                "REASONNAME", "TYPENAME", "TITLE", "OPENEDDATETIME", "CASESTATUS",
                "CLOSEDDATETIME", "XCOORD", "YCOORD", "LastUpdateDate",
                "geometry_x", "geometry_y"]


def rename_fields(flat: DataFrame) -> DataFrame:
    """Feed field names to warehouse column names; values unchanged."""
    renamed = [F.col(src).alias(dst) for src, dst in schemas.FEED_RENAMES]
    extra = [c for c in ("dataset_year", "fetched_at") if c in flat.columns]
    return flat.select("page_id", "feature_index", *renamed, *extra)


def coerce_types(renamed: DataFrame) -> DataFrame:
    """Warehouse types: epoch-ms times become UTC instants, the rest keep their type.

    Casts are ANSI (the session default), so an unrepresentable value fails the job.
    """
    out = []
    types = dict(schemas.RAW_FIELDS)
    for name in renamed.columns:
        if name in schemas.FEED_TIME_FIELDS:
            out.append(epoch_ms_to_timestamp(F.col(name)).alias(name))
        elif name in types:
            out.append(F.col(name).cast(types[name]).alias(name))
        else:
            out.append(F.col(name))
    return renamed.select(*out)


def ingest_pages(pages: DataFrame, fail_fast: bool = True) -> DataFrame:
    """Typed request rows from fetched pages, ready to land.

    ``source_year`` is the page's dataset year and ``load_date`` the UTC
    ``yyyyMMdd`` of the fetch. Features repeated on two pages stay repeated.
    """
    typed = coerce_types(rename_fields(flatten_features(pages, fail_fast)))
    return typed.select(
        *schemas.RAW_COLUMNS,
        F.col("dataset_year").alias("source_year"),
        yyyymmdd(F.col("fetched_at")).alias("load_date"))
