"""News: flattening search responses, the url-keyed article table, staging,
symbol mentions and search terms.

Search responses carry a list of article structs.  Articles are keyed by url
(stripped, case-sensitive); a load overwrites the text fields of stored urls
and inserts new ones.  Mentions are plain substring matches of the lower-cased
symbol, with no word boundary, exactly as the source models match them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.text import HAS_ASCII_LETTER, TICKER_LIKE, literal_contains, strip
from candela.functions.timefn import utc_wall_time
from candela.operators.matching import substring_pairs

# ISO-8601 instant with a 'Z' or a numeric offset, optional fraction of a second.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
ARTICLE_COLUMNS = ("url", "source", "title", "description", "published_at", "raw_text")
SEARCH_CHUNK = 10
MIN_TERM_LENGTH = 3


def parse_published_at(text: Column) -> Column:
    """ISO-8601 text with Z or an offset, as UTC wall time; anything else is NULL."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.when(text.rlike(ISO_INSTANT), utc_wall_time(parsed))


def flatten_articles(payloads: DataFrame) -> DataFrame:
    """One row per article element of each non-error response, with its position."""
    responses = payloads.filter(F.coalesce(F.col("status") != "error", F.lit(True)))
    exploded = responses.select("response_id", F.posexplode("articles").alias("position", "a"))
    return exploded.select(
        "response_id", "position",
        strip(F.col("a.url")).alias("url"),
        F.col("a.source.name").alias("source"),
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.publishedAt").alias("published_text"),
        parse_published_at(F.col("a.publishedAt")).alias("published_at"),
        F.col("a.content").alias("raw_text"))


def has_url(articles: DataFrame) -> Column:
    return F.col("url").isNotNull() & (F.col("url") != "")


def refused_articles(payloads: DataFrame) -> DataFrame:
    """Article elements without a url, which the article table can't take."""
    elements = flatten_articles(payloads)
    return elements.filter(~F.coalesce(has_url(elements), F.lit(False))).select(
        F.col("response_id").alias("source_id"), "position", F.lit("missing_url").alias("reason"))


def first_per_url(articles: DataFrame, last: bool = False) -> DataFrame:
    """Keep one element per url: the first by (response_id, position).

    With ``last`` the text fields come from the last response carrying the
    url (its first position), while published_at still comes from the first:
    that is what applying the responses one after another leaves behind.
    An aggregation, so repeats of a popular url are combined map-side.
    """
    kept = articles.filter(has_url(articles))
    fields = F.struct("source", "title", "description", "raw_text")
    first_order = F.struct("response_id", "position")
    last_order = F.struct("response_id", (-F.col("position")).alias("p"))
    agg = kept.groupBy("url").agg(
        F.min_by(F.struct(fields.alias("f"), "published_at", "published_text"), first_order)
        .alias("first"),
        F.max_by(fields, last_order).alias("latest"))
    src = "latest" if last else "first.f"
    return agg.select("url", *[F.col(f"{src}.{c}").alias(c) for c in
                               ("source", "title", "description", "raw_text")],
                      F.col("first.published_at").alias("published_at"),
                      F.col("first.published_text").alias("published_text"))


# Most urls a load may carry for its url set to be broadcast (urls only, no texts).
UPSERT_BROADCAST_LIMIT = 100_000
STORED_COLUMNS = ("id", "url", "source", "title", "description", "published_at", "raw_text",
                  "ingested_at")


def upsert_articles(stored: DataFrame, batch: DataFrame, loaded_at: Column | None = None,
                    broadcast_limit: int = UPSERT_BROADCAST_LIMIT,
                    batch_bound: int | None = None) -> DataFrame:
    """Upsert a batch (one row per url) into the stored article table.

    A stored url takes the batch's title, description, raw_text and source,
    even NULL ones, and keeps its id, published_at and ingested_at.  New urls
    are inserted with a stable hash id.  Stored urls absent from the batch
    are unchanged.

    A load is small next to the table it updates.  When the batch (counted,
    or bounded by ``batch_bound``) is within ``broadcast_limit`` urls, only
    its url set is broadcast: stored rows of other urls pass through an anti
    join without a shuffle, and just the stored rows the batch touches (no
    more than the batch) meet it in a full outer join on url.  A larger batch
    joins the whole table.
    """
    now = (loaded_at if loaded_at is not None else F.current_timestamp()).cast("timestamp_ntz")
    bound = batch_bound if batch_bound is not None else batch.count()
    if bound > broadcast_limit:
        return _upsert_join(stored, batch, now)
    urls = F.broadcast(batch.select("url"))
    untouched = stored.join(urls, "url", "left_anti").select(*STORED_COLUMNS)
    touched = stored.join(urls, "url", "left_semi")
    return untouched.unionByName(_upsert_join(touched, batch, now))


def _upsert_join(stored: DataFrame, batch: DataFrame, now: Column) -> DataFrame:
    """The upsert as one full outer join of stored rows and batch rows on url."""
    s = stored.select(*STORED_COLUMNS).alias("s")
    b = batch.select("url", "source", "title", "description", "published_at", "raw_text",
                     now.alias("_loaded_at"), F.lit(True).alias("_in_batch")).alias("b")
    joined = s.join(b, F.col("s.url") == F.col("b.url"), "full_outer")
    in_batch = F.col("b._in_batch").isNotNull()
    in_store = F.col("s.url").isNotNull()

    def pick(c: str) -> Column:
        return F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c)

    return joined.select(
        F.when(in_store, F.col("s.id")).otherwise(F.xxhash64(F.col("b.url"))).alias("id"),
        F.coalesce(F.col("s.url"), F.col("b.url")).alias("url"),
        pick("source"), pick("title"), pick("description"),
        F.when(in_store, F.col("s.published_at")).otherwise(F.col("b.published_at"))
        .alias("published_at"),
        pick("raw_text"),
        F.when(in_store, F.col("s.ingested_at")).otherwise(F.col("b._loaded_at")).alias("ingested_at"))


TEXT_FIELDS = ("title", "description", "raw_text", "source")


def article_changes(stored: DataFrame, elements: DataFrame, load: Column) -> DataFrame:
    """What loads of article elements insert into or change in the stored table.

    Loads apply in the order of ``load``; within one, a url's first element counts.  One row
    per load and url that is new or whose texts differ from those stored until then, with
    the values stored after it.  A stored publication time stays.  States are compared by
    digests, so the texts of a url that very many loads bring again never meet in one task.
    """
    digests = [F.md5(F.col(c).cast("binary")).alias(c) for c in TEXT_FIELDS]
    kept = elements.filter(has_url(elements)).withColumn("load", load.cast("bigint"))
    place = F.struct("response_id", "position")
    firsts = (kept.select("url", "load", place.alias("place"), F.struct("published_at", F.struct(*digests).alias("texts")).alias("state"))
              .groupBy("url", "load").agg(F.min("place").alias("place"), F.min_by("state", "place").alias("state")))
    held = stored.join(firsts.select("url").distinct(), "url", "left_semi").select(
        "url", F.struct("published_at", F.struct(*digests).alias("texts")).alias("state"))
    by_load = Window.partitionBy("url").orderBy(F.asc_nulls_first("load"))
    states = (firsts.unionByName(held, allowMissingColumns=True)
              .withColumn("before", F.lag("state.texts").over(by_load))
              .withColumn("published_at", F.first("state.published_at").over(by_load)))
    differs = [~F.col(f"before.{c}").eqNullSafe(F.col(f"state.texts.{c}")) for c in TEXT_FIELDS]
    fields = F.array_compact(F.array(*[F.when(d, F.lit(c)) for d, c in zip(differs, TEXT_FIELDS)]))
    changed = (states.filter(F.col("load").isNotNull())
               .select("load", "url", "place.*", "published_at", F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"),
                       F.when(F.col("before").isNotNull(), fields).alias("changed_fields"))
               .filter((F.col("change") == "insert") | (F.size("changed_fields") > 0)))
    return (changed.join(kept.select("response_id", "position", *TEXT_FIELDS), ["response_id", "position"])
            .select("load", "url", "change", "changed_fields", *TEXT_FIELDS, "published_at"))


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored table after logged changes: per url, the texts of its last one."""
    order = F.struct("batch", "load")
    latest = changes.groupBy("url").agg(F.max_by(F.struct(*TEXT_FIELDS), order).alias("texts"), F.min_by("published_at", order).alias("published_at"),
                                        F.min("logged_at").alias("logged_at"))
    return upsert_articles(stored, latest.select("url", "texts.*", "published_at", "logged_at"), F.col("logged_at"))


def ingest_report(payloads: DataFrame, stored: DataFrame) -> DataFrame:
    """One-row account of a news load: every flattened element is dropped,
    repeated, inserted or updated.

    The counts come from a single global aggregation over a union of
    differently tagged rows (responses, url-less elements, one row per url),
    so nothing is collected and no single-row tables are cross-joined.
    """
    elements = flatten_articles(payloads)
    responses = payloads.select(F.lit("response").alias("kind"),
                                (F.col("status") == "error").alias("flag"),
                                F.lit(0).cast("bigint").alias("n"),
                                F.lit(False).alias("unparsed"))
    dropped = elements.filter(~has_url(elements) | F.col("url").isNull()).select(
        F.lit("dropped").alias("kind"), F.lit(False).alias("flag"),
        F.lit(1).cast("bigint").alias("n"), F.lit(False).alias("unparsed"))
    per_url = (elements.filter(has_url(elements)).groupBy("url")
               .agg(F.count("*").alias("n"),
                    F.min_by(F.struct("published_at", "published_text"),
                             F.struct("response_id", "position")).alias("first")))
    stored_urls = stored.select("url", F.lit(True).alias("_stored")).dropDuplicates(["url"])
    urls = per_url.join(stored_urls, "url", "left").select(
        F.lit("url").alias("kind"), F.coalesce("_stored", F.lit(False)).alias("flag"),
        F.col("n"),
        (F.col("first.published_at").isNull()).alias("unparsed"))
    rows = responses.unionByName(dropped).unionByName(urls)
    is_url = F.col("kind") == "url"
    return rows.agg(
        F.count_if(F.col("kind") == "response").alias("responses"),
        F.count_if((F.col("kind") == "response") & F.col("flag")).alias("error_responses"),
        F.sum(F.when(F.col("kind") != "response", F.col("n")).otherwise(0)).cast("bigint")
        .alias("articles"),
        F.count_if(F.col("kind") == "dropped").alias("dropped_no_url"),
        F.sum(F.when(is_url, F.col("n") - 1).otherwise(0)).cast("bigint").alias("repeated"),
        F.count_if(is_url & ~F.col("flag")).alias("inserted"),
        F.count_if(is_url & F.col("flag")).alias("updated"),
        F.count_if(is_url & F.col("unparsed")).alias("unparsed_dates"))


def stage_news(news: DataFrame) -> DataFrame:
    """Stored articles with a title and a time, normalised for symbol matching.

    sentiment_text joins the untrimmed lower-cased title and description
    with a space and trims the result, as the source model builds it.
    """
    kept = news.filter(F.col("title").isNotNull() & F.col("published_at").isNotNull())
    title = F.lower(F.col("title"))
    desc = F.coalesce(F.lower(F.col("description")), F.lit(""))
    return kept.select(
        F.col("id").alias("article_id"), F.col("source").alias("publisher"), "url",
        F.trim(title).alias("title_clean"),
        F.trim(desc).alias("description_clean"),
        F.trim(F.concat(title, F.lit(" "), desc)).alias("sentiment_text"),
        "raw_text", "published_at",
        F.to_date("published_at").alias("article_date"))


def symbol_mentions(articles: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every (article, symbol) pair where lower(symbol) occurs in the cleaned title
    or the matching text (a literal substring join, see ``substring_pairs``).
    """
    needles = symbols.select("symbol", F.lower("symbol").alias("_needle")).distinct()
    arts = articles.select("url", "article_id", "article_date", "title_clean", "sentiment_text")
    pairs = substring_pairs(arts, ["title_clean", "sentiment_text"], needles, "_needle")
    in_title = F.coalesce(literal_contains(F.col("title_clean"), F.col("_needle")), F.lit(False))
    return pairs.select("url", "symbol", "article_id",
                        F.col("article_date").alias("sentiment_date"),
                        F.when(in_title, "title").otherwise("text").alias("matched_in"),
                        "title_clean")


def daily_mentions(mentions: DataFrame) -> DataFrame:
    """Articles mentioning each symbol per day, with the greatest cleaned title.

    The sentiment columns stay typed NULLs: no sentiment is scored.
    """
    return mentions.groupBy("symbol", "sentiment_date").agg(
        F.count("*").alias("article_count"),
        F.max("title_clean").alias("sample_headline"),
        F.lit(None).cast("double").alias("avg_sentiment_score"),
        F.lit(None).cast("bigint").alias("positive_count"),
        F.lit(None).cast("bigint").alias("negative_count"))


def search_terms(history_symbols: DataFrame, directory: DataFrame) -> DataFrame:
    """One candidate search term per symbol, validated.

    base is the text before the first '.', upper-cased and stripped; the term
    is the listed company name of base (stripped) when there is one, else
    base.  A term is valid with at least three characters and either a full
    ticker-like match or an ASCII letter.
    """
    syms = history_symbols.select("symbol").distinct().withColumn(
        "base", strip(F.upper(F.substring_index(F.col("symbol"), ".", 1))))
    names = directory.select(F.col("symbol").alias("base"),
                             strip(F.col("company_name")).alias("_name")).dropDuplicates(["base"])
    terms = syms.join(names, "base", "left").withColumn(
        "term", F.coalesce(F.col("_name"), F.col("base")))
    s = strip(F.col("term"))
    ticker_like = s.rlike(TICKER_LIKE)
    valid = (F.length(s) >= MIN_TERM_LENGTH) & (ticker_like | s.rlike(HAS_ASCII_LETTER))
    return terms.select("symbol", "term", valid.alias("is_valid"), ticker_like.alias("ticker_like"))


def positions(df: DataFrame, order_by: list[str], name: str = "pos") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order_by`` order without a one-task window.

    The rows are range-sorted across tasks; each task's row count becomes an
    offset (one row per task, a small table) and each row adds its index
    inside its task.
    """
    ordered = df.orderBy(*order_by).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"))
    from candela.session import materialize
    ordered = materialize(ordered, "positions")
    counts = ordered.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first"))
            .drop("_part", "_mono", "_first", "_offset"))


def chunked_terms(terms: DataFrame, size: int = SEARCH_CHUNK) -> DataFrame:
    """Valid terms in symbol order, numbered and cut into consecutive chunks."""
    valid = terms.filter("is_valid").select("symbol", "term")
    numbered = positions(valid, ["symbol"])
    return numbered.withColumn("chunk_no", (F.col("pos") / size).cast("int"))


def search_queries(chunks: DataFrame) -> DataFrame:
    """One quoted OR-query per chunk of terms."""
    agg = chunks.groupBy("chunk_no").agg(
        F.count("*").cast("int").alias("n_terms"),
        F.sort_array(F.collect_list(F.struct("pos", "term"))).alias("_terms"))
    return agg.select("chunk_no", "n_terms", F.array_join(F.transform(
        "_terms", lambda t: F.concat(F.lit('"'), t["term"], F.lit('"'))), " OR ").alias("query"))


def recent_articles(chunks: DataFrame, news: DataFrame, as_of: str = "2024-02-01 00:00:00",
                    hours: int = 72, k: int = 100) -> DataFrame:
    """Per search chunk, the newest ``k`` articles of the last ``hours`` matching any term.

    A term matches case-insensitively as literal text in the title,
    description or raw text (a literal substring join).  Ties on time go to the
    smaller url.  Ranking uses a per-chunk top-k, which Spark pre-limits in
    each task before the shuffle.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(0), F.lit(hours))
    recent = news.filter((F.col("published_at") >= start) & (F.col("published_at") < end)).select(
        "url", "published_at",
        F.lower(F.concat_ws("\u0000", F.coalesce("title", F.lit("")),
                            F.coalesce("description", F.lit("")),
                            F.coalesce("raw_text", F.lit("")))).alias("_text"))
    terms = chunks.select("chunk_no", F.lower("term").alias("_term"))
    matched = (substring_pairs(recent, ["_text"], terms, "_term")
               .select("chunk_no", "url", "published_at").distinct())
    w = Window.partitionBy("chunk_no").orderBy(F.col("published_at").desc(), F.col("url"))
    return (matched.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("chunk_no", "url", "published_at", "rank"))


def publisher_daily_counts(news: DataFrame) -> DataFrame:
    """Articles per publisher and day; a NULL publisher is its own group."""
    kept = news.filter(F.col("published_at").isNotNull())
    return kept.groupBy(F.col("source").alias("publisher"),
                        F.to_date("published_at").alias("article_date")).agg(
        F.count("*").alias("articles"),
        F.count_if(F.col("raw_text").isNotNull() & (F.col("raw_text") != "")).alias("with_text"))


def top_publishers(payloads: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` publishers with the most flattened elements, repeats included.

    Counted exactly with a partial (map-side) aggregation, which is cheap
    because the publisher dimension is small; a single hot publisher is
    pre-aggregated per task before the shuffle.
    """
    elements = flatten_articles(payloads).filter(F.col("source").isNotNull())
    counts = elements.groupBy(F.col("source").alias("publisher")).agg(
        F.count("*").alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("publisher")).limit(k)


def news_reach(mentions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct articles mentioning each symbol (HyperLogLog++)."""
    return mentions.groupBy("symbol").agg(
        F.approx_count_distinct("url", rsd).cast("bigint").alias("approx_articles"))


def top_mentioned_daily(daily: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most mentioned symbols per day, ties by symbol."""
    w = Window.partitionBy("sentiment_date").orderBy(F.col("article_count").desc(), F.col("symbol"))
    return (daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("sentiment_date", "rank", "symbol", "article_count"))
