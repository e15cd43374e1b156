"""Job entry points: each reads the stored tables from a folder and returns its result as a DataFrame.

Every function takes ``(spark, tables_dir)`` plus optional parameters with
data-derived defaults, so each can run as is over a folder holding
``tweet_records``, ``labelled_tweets``, ``window_updates``, ``lexicon``,
``range_requests``, ``consumer_offsets`` and ``rated_posts`` as Parquet.  Jobs that write
(window tables, exports, compactions, streams) write under a fresh folder
inside the session's ``spark.checkpoint.dir`` and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.functions import model as model_fn
from moodgauge.functions.hashtags import first_hashtag as first_hashtag_of
from moodgauge.functions.polarity import polarity
from moodgauge.functions.scoring import label_posts, suggest_terms
from moodgauge.functions.timing import DAY, MICROS, WINDOW_SECONDS, greatest_time, trailing_start, window_start
from moodgauge.operators import author_sketches, authors, day_table, interval_table, key_lookup, keying, tallies
from moodgauge.operators import window_table as wt
from moodgauge.plans import trailing
from moodgauge.schemas import LABELLED_SCHEMA, POST_COLUMNS, TALLY_COLUMNS, WINDOW_COLUMNS
from moodgauge.sources import offsets, records
from moodgauge.sources import tables as tb
from moodgauge.sources.json_export import encode_labelled_json as encode_labelled, write_json_values
from moodgauge.streaming import frequent_tags, ingest, pruning, record_stream, report, window_job
from moodgauge.streaming.storage import new_run_dir, read_version, write_version


# ----------------------------------------------------------------- inputs


def _records(spark, d):
    return tb.read_records(spark, d)


def _labelled(spark, d):
    return tb.read_table(spark, d, tb.LABELLED_TWEETS)


def _updates(spark, d):
    return tb.read_table(spark, d, tb.WINDOW_UPDATES)


def _lexicon(spark, d):
    return tb.read_table(spark, d, tb.LEXICON)


def _windows(spark, d):
    return wt.latest_window_tallies(_updates(spark, d))


def busiest_key(windows: DataFrame, dimension: str) -> Column:
    """The non-null key of ``dimension`` with the most windows (ties: the smallest key), as a scalar subquery."""
    ranked = (
        windows.where((F.col("dimension") == dimension) & F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("key"))
        .limit(1)
        .select("key")
    )
    return ranked.scalar()


def middle_batch(updates: DataFrame) -> Column:
    """Midpoint of the table's batch ids, (min + max) div 2, as a scalar subquery."""
    return updates.select(F.floor((F.min("batch_id") + F.max("batch_id")) / 2).cast("bigint")).scalar()


def busiest_group(consumer_offsets: DataFrame) -> Column:
    """The consumer group with the most commits (ties: the smallest id), as a scalar subquery."""
    return (
        consumer_offsets.dropDuplicates(["committed_at", "group_id", "partition", "topic"])
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("group_id"))
        .limit(1)
        .select("group_id")
        .scalar()
    )


# ----------------------------------------------------------- window table


def latest_window_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wt.latest_window_tallies(_updates(spark, tables_dir))


def windows_as_of_batch(spark: SparkSession, tables_dir: str, batch=None) -> DataFrame:
    updates = _updates(spark, tables_dir)
    return wt.windows_as_of_batch(updates, middle_batch(updates) if batch is None else batch)


def upsert_window_table(spark: SparkSession, tables_dir: str, cut=None, table_path: str | None = None) -> DataFrame:
    """Compact revisions up to ``cut``, store that, merge the later revisions in as the next version.

    Merging the same revisions again would leave the table unchanged.
    """
    updates = _updates(spark, tables_dir)
    if cut is None:
        cut = updates.select(F.floor((F.min("batch_id") + F.max("batch_id")) / 2).cast("bigint")).first()[0]
    root = table_path or new_run_dir(spark, "upsert-window-table")
    write_version(spark, root, wt.latest_window_tallies(updates.where(F.col("batch_id") <= cut)))
    new_rows = updates.where(F.col("batch_id") > cut)
    write_version(spark, root, wt.upsert_windows(read_version(spark, root), new_rows))
    return read_version(spark, root).select(*wt.REVISION_COLUMNS)


def expire_windows(spark: SparkSession, tables_dir: str, retention_days: int = 366, table_path: str | None = None) -> DataFrame:
    """Compact and expire, written as a new complete version of the table; returns that version."""
    root = table_path or new_run_dir(spark, "expired-window-table")
    write_version(spark, root, wt.expire_windows(_updates(spark, tables_dir), retention_days))
    return read_version(spark, root).select(*wt.REVISION_COLUMNS)


def prune_window_batches(spark: SparkSession, tables_dir: str, retention_days: int = 366) -> DataFrame:
    """Delete the batches that no answer needs from a copy of the window table stored batch by batch.

    Returns every batch with its row counts and whether it was removed; the given table stays as it is.
    """
    own = pruning.OwnFolders(spark)
    path = new_run_dir(spark, "window-batches")
    pruning.store_by_batch(own, _updates(spark, tables_dir), path)
    return pruning.prune_batches(own, path, retention_days)


def window_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wt.window_changelog(_updates(spark, tables_dir))


def check_window_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wt.check_window_table(_updates(spark, tables_dir))


def top_hashtags_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten most posted hashtags."""
    return day_table.top_hashtags_by_day(_windows(spark, tables_dir))


def _summed_incrementally(spark, tables_dir, cut, root, name, build, update) -> DataFrame:
    """Build a table of sums from revisions up to ``cut``, then bring it up to date with the later ones.

    The windows are merged first.  A run that stops before the sums follow
    can be repeated: merging again changes nothing, and the sums of all that
    the new revisions touch are worked out from the merged windows.
    """
    updates = _updates(spark, tables_dir)
    cut = middle_batch(updates) if cut is None else F.lit(cut)
    windows, sums = f"{root}/windows", f"{root}/{name}"
    write_version(spark, windows, wt.latest_window_tallies(updates.where(F.col("batch_id") <= cut)))
    write_version(spark, sums, build(read_version(spark, windows)))
    apply_revisions(spark, windows, sums, updates.where(F.col("batch_id") > cut), update)
    return read_version(spark, sums)


def apply_revisions(spark: SparkSession, windows: str, sums: str, new_rows: DataFrame, update) -> None:
    """Merge new revisions into the stored windows, then into the table of sums beside them."""
    write_version(spark, windows, wt.upsert_windows(read_version(spark, windows), new_rows))
    write_version(spark, sums, update(read_version(spark, sums), read_version(spark, windows), new_rows))


def roll_up_days(spark: SparkSession, tables_dir: str, cut=None, table_path: str | None = None) -> DataFrame:
    """The table of daily tallies, built from revisions up to ``cut`` and updated with the later ones."""
    root = table_path or new_run_dir(spark, "day-table")
    build, update = day_table.day_tallies, day_table.refresh_days
    days = _summed_incrementally(spark, tables_dir, cut, root, "days", build, update)
    return days.select(*day_table.DAY_KEY, *TALLY_COLUMNS, "windows")


def interval_tallies(spark: SparkSession, tables_dir: str, cut=None, table_path: str | None = None) -> DataFrame:
    """The table of hourly, daily and 32-day tallies, built and updated in the same way."""
    root = table_path or new_run_dir(spark, "interval-table")
    build, update = interval_table.interval_tallies, interval_table.refresh_intervals
    sums = _summed_incrementally(spark, tables_dir, cut, root, "intervals", build, update)
    return sums.select(*interval_table.INTERVAL_KEY, *TALLY_COLUMNS)


def merge_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wt.merge_tallies(_windows(spark, tables_dir))


def fetch_windows(spark: SparkSession, tables_dir: str, dimension: str = "user", key=None, start=None, end=None) -> DataFrame:
    """One key's windows in a range; by default the busiest author's trailing day before the newest window."""
    windows = _windows(spark, tables_dir)
    k = busiest_key(windows, dimension) if key is None else key
    as_of = trailing.newest_window_start(windows)
    e = as_of if end is None else F.lit(end).cast("timestamp")
    s = trailing_start(as_of, DAY) if start is None else F.lit(start).cast("timestamp")
    return wt.fetch_windows(windows, dimension, k, s, e)


def encode_tally_json(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Each window's current tally as JSON text, written as a text folder; returns the values with their window."""
    values = wt.encode_tally_json(_windows(spark, tables_dir))
    write_json_values(values, out_path or new_run_dir(spark, "tally-json"))
    return values


def format_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing.format_key_tallies(wt.merge_tallies(_windows(spark, tables_dir)))


def last_day(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return trailing.last_day(_windows(spark, tables_dir), as_of)


def last_month(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return trailing.last_month(_windows(spark, tables_dir), as_of)


def last_year(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return trailing.last_year(_windows(spark, tables_dir), as_of)


def user_last_day(spark: SparkSession, tables_dir: str, nick=None, as_of=None) -> DataFrame:
    """One author's day; by default the author with the most windows."""
    windows = _windows(spark, tables_dir)
    return trailing.user_last_day(windows, busiest_key(windows, "user") if nick is None else nick, as_of)


def hashtag_last_day(spark: SparkSession, tables_dir: str, tag=None, as_of=None) -> DataFrame:
    """One hashtag's day; by default the tag with the most windows."""
    windows = _windows(spark, tables_dir)
    return trailing.hashtag_last_day(windows, busiest_key(windows, "hashtag") if tag is None else tag, as_of)


def horizon_report(spark: SparkSession, tables_dir: str, nick=None, as_of=None) -> DataFrame:
    windows = _windows(spark, tables_dir)
    return trailing.horizon_report(windows, busiest_key(windows, "user") if nick is None else nick, as_of)


def trailing_tallies_all_keys(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return trailing.trailing_tallies_all_keys(_windows(spark, tables_dir), as_of)


def answer_range_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = tb.read_table(spark, tables_dir, tb.RANGE_REQUESTS)
    return trailing.answer_range_requests(requests, _windows(spark, tables_dir))


def trailing_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing.request_bounds(tb.read_table(spark, tables_dir, tb.RANGE_REQUESTS))


# -------------------------------------------------------- labelled posts


def polarity_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = _labelled(spark, tables_dir).select("sentiment").distinct()
    return labels.select("sentiment", polarity(F.col("sentiment")).alias("polarity"))


def first_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    bodies = _labelled(spark, tables_dir).select("body").distinct()
    return bodies.select("body", first_hashtag_of(F.col("body")).alias("tag"))


def key_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keying.key_by_user(_labelled(spark, tables_dir)).select("id", "nick", "event_time", "sentiment", "key")


def key_by_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keying.key_by_hashtag(_labelled(spark, tables_dir)).select("id", "body", "event_time", "sentiment", "key")


def key_by_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _labelled(spark, tables_dir).select("id", "nick", "body", "event_time", "sentiment")
    return keying.key_by_dimensions(posts).select("dimension", "key", "id", "event_time", "sentiment")


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _labelled(spark, tables_dir).select("id", "event_time")
    return tallies.tumbling_window(posts).select("id", "event_time", "window_start", "window_end")


def sentiment_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.sentiment_tally(_labelled(spark, tables_dir))


def windowed_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.windowed_by_user(_labelled(spark, tables_dir))


def windowed_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.windowed_overall(_labelled(spark, tables_dir))


def windowed_by_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.windowed_by_hashtag(_labelled(spark, tables_dir))


def backfill_window_table(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Batch window table of all three dimensions from stored labelled posts, written as one version."""
    root = table_path or new_run_dir(spark, "backfill-window-table")
    write_version(spark, root, tallies.window_table(_labelled(spark, tables_dir)))
    return read_version(spark, root).select(*WINDOW_COLUMNS)


def distinct_authors(spark: SparkSession, tables_dir: str, as_of=None, table_path: str | None = None) -> DataFrame:
    """Different authors of the trailing day, month and year, overall and per hashtag, from stored sketches."""
    posts = _labelled(spark, tables_dir)
    root = table_path or new_run_dir(spark, "author-sketches")
    write_version(spark, root, author_sketches.sketch_authors(posts))
    newest = window_start(greatest_time(posts, "event_time")) if as_of is None else F.lit(as_of).cast("timestamp")
    return author_sketches.count_authors(read_version(spark, root), newest)


def encode_labelled_json(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Labelled posts as JSON text values, written as a text folder; returns the values with their record time."""
    values = encode_labelled(_labelled(spark, tables_dir))
    write_json_values(values, out_path or new_run_dir(spark, "labelled-json"))
    return values


def scorer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored upstream labels against the lexicon scorer's labels, counted by polarity class."""
    posts = _labelled(spark, tables_dir).select("body", F.col("sentiment").alias("stored"))
    scored = label_posts(posts, _lexicon(spark, tables_dir), out="scored")
    return scored.groupBy(
        polarity(F.col("stored")).alias("stored_class"), polarity(F.col("scored")).alias("scored_class")
    ).agg(F.count(F.lit(1)).alias("rows"))


def running_tallies(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the stored labelled posts through the window job; returns the table at its latest revisions."""
    run = run_dir or new_run_dir(spark, "running-tallies")
    window_job.use_rocksdb_state(spark)
    source = tb.stream_path(tables_dir, tb.LABELLED_TWEETS)
    window_job.labelled_window_job(spark, source, f"{run}/windows", f"{run}/checkpoint")
    return window_job.read_window_table(spark, f"{run}/windows")


# ------------------------------------------------------- landed records


def decode_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.decode_tweets(_records(spark, tables_dir))


def reject_bad_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.reject_bad_tweets(_records(spark, tables_dir))


def reject_counts_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.reject_counts_by_reason(_records(spark, tables_dir))


def _label_records(spark, tables_dir, recs: DataFrame | None = None) -> DataFrame:
    posts = records.decode_tweets(_records(spark, tables_dir) if recs is None else recs)
    return label_posts(posts, _lexicon(spark, tables_dir))


def label_sentiment(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Label every valid distinct record with the lexicon scorer and write the labelled posts as a table."""
    root = table_path or new_run_dir(spark, "labelled-posts")
    write_version(spark, root, _label_records(spark, tables_dir).select(*POST_COLUMNS, "sentiment"))
    return read_version(spark, root).select("topic", "partition", "offset", "id", "sentiment")


def _rated_for_training(spark, d):
    """Posts rated by people, without every fifth, which is held out to judge the scorer."""
    return tb.read_table(spark, d, tb.RATED_POSTS).where(F.col("post_id") % 5 != 0)


def train_sentiment_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the model scorer on rated posts, save it, load it afresh and label the held-out posts."""
    path = model_path or f"{new_run_dir(spark, 'sentiment-model')}/model"
    model_fn.train_label_model(_rated_for_training(spark, tables_dir)).write().overwrite().save(path)
    held_out = tb.read_table(spark, tables_dir, tb.RATED_POSTS).where(F.col("post_id") % 5 == 0)
    posts = held_out.select("post_id", "body", F.col("sentiment").alias("rated"))
    labelled = model_fn.apply_label_model(model_fn.load_label_model(path), posts, out="predicted")
    return labelled.select("post_id", "rated", "predicted")


def label_sentiment_model(spark: SparkSession, tables_dir: str, model=None, model_path: str | None = None) -> DataFrame:
    """Label every valid distinct record with a trained five-class model instead of the lexicon.

    ``model`` is a fitted Spark ML pipeline.  Otherwise the model saved at
    ``model_path`` is loaded; when there is none yet, one is fitted on the
    posts rated by people (see train_sentiment_model) and saved there.
    """
    if model is None:
        model = model_fn.load_or_train_label_model(_rated_for_training(spark, tables_dir), model_path)
    posts = records.decode_tweets(_records(spark, tables_dir))
    return model_fn.apply_label_model(model, posts).select("topic", "partition", "offset", "id", "sentiment")


def suggest_lexicon_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the lexicon lacks and how people rated the posts that use them."""
    return suggest_terms(tb.read_table(spark, tables_dir, tb.RATED_POSTS), _lexicon(spark, tables_dir))


def rebuild_windows_from_records(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Batch rebuild of the whole window table from landed records, replacing the table as one new version."""
    root = table_path or new_run_dir(spark, "rebuilt-window-table")
    write_version(spark, root, tallies.window_table(_label_records(spark, tables_dir)))
    return read_version(spark, root).select(*WINDOW_COLUMNS)


def erase_author(spark: SparkSession, tables_dir: str, nick: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Erase one author from a copy of the landed records and from the window table built from them.

    Returns the windows in which the author's posts counted, with what
    remains.  By default the author with the most valid records is erased.
    The new records and windows are complete versions, and the old ones are
    deleted once both are committed.
    """
    own = pruning.OwnFolders(spark)
    run = own.new(run_dir or new_run_dir(spark, "erase-author"))
    landed, table = f"{run}/records", f"{run}/windows"
    write_version(spark, landed, _records(spark, tables_dir))
    stored = read_version(spark, landed)
    write_version(spark, table, tallies.window_table(_label_records(spark, tables_dir, stored)))
    name = authors.busiest_author(read_version(spark, table)) if nick is None else nick

    possible = authors.may_be_authored(name)
    others = stored.where(~possible).withColumn("authored", F.lit(False))
    mine = authors.with_author(stored.where(possible), name).drop("valid")
    write_version(spark, f"{run}/marked", mine.unionByName(others))
    marked = read_version(spark, f"{run}/marked")
    deleted = tallies.window_table(_label_records(spark, tables_dir, marked.where("authored").select(*stored.columns)))
    write_version(spark, f"{run}/corrections", authors.subtract_windows(read_version(spark, table), deleted))
    corrections = read_version(spark, f"{run}/corrections")
    write_version(spark, table, authors.correct_windows(read_version(spark, table), corrections).select(*WINDOW_COLUMNS))
    write_version(spark, landed, marked.where("NOT authored").select(*stored.columns))
    for old in (f"{landed}/version=0", f"{table}/version=0", f"{run}/marked"):
        own.delete(old)
    return corrections.select(*wt.WINDOW_KEY, *TALLY_COLUMNS)


def export_author(spark: SparkSession, tables_dir: str, nick: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Write all that is stored about one author to a folder: ``records`` and ``windows``; returns the records.

    By default it is the author with the most valid records.  Windows are
    looked up in a copy of the window table laid out by key, where a lookup
    opens one bucket of keys and skips the row groups without the author.
    """
    run = run_dir or new_run_dir(spark, "export-author")
    records_in = _records(spark, tables_dir)
    name = authors.most_active_author(records_in) if nick is None else nick
    write_version(spark, f"{run}/records", authors.authored_records(records_in, name))
    key_lookup.write_by_key(_windows(spark, tables_dir), f"{run}/windows_by_key")
    mine = key_lookup.read_key(spark, f"{run}/windows_by_key", "user", name)
    write_version(spark, f"{run}/windows", mine.select(*wt.REVISION_COLUMNS))
    return read_version(spark, f"{run}/records")


def records_last_day(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The trailing day's tally straight from landed records.

    A post counts when its 10-second window starts in [as_of - 1 day, as_of].
    Records are first cut to a slightly wider record-time range, pushed to
    the Parquet scan as literal bounds, so only about a day of records is
    read, de-duplicated, decoded and scored.
    """
    recs = _records(spark, tables_dir)
    t = greatest_time(recs, "timestamp") if as_of is None else F.lit(as_of).cast("timestamp")
    lo = trailing_start(t, DAY)
    pad = F.lit(WINDOW_SECONDS * MICROS)
    near = recs.where(
        (F.col("timestamp") >= F.timestamp_micros(F.unix_micros(lo) - pad))
        & (F.col("timestamp") < F.timestamp_micros(F.unix_micros(t) + pad))
    )
    labelled = _label_records(spark, tables_dir, near)
    in_range = window_start(F.col("event_time")).between(lo, t)
    return tallies.sentiment_tally(labelled.where(in_range))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.consumer_lag(tb.read_table(spark, tables_dir, tb.CONSUMER_OFFSETS), _records(spark, tables_dir))


def resume_from_committed_offsets(spark: SparkSession, tables_dir: str, group_id=None) -> DataFrame:
    """Records a restart of ``group_id`` would read; by default the group with the most commits."""
    commits = tb.read_table(spark, tables_dir, tb.CONSUMER_OFFSETS)
    if group_id is None:
        group_id = busiest_group(commits)
    return offsets.resume_from_committed_offsets(_records(spark, tables_dir), commits, group_id)


def late_records_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.late_records_by_partition(_records(spark, tables_dir))


# -------------------------------------------------------------- streams


def read_tweet_stream(spark: SparkSession, tables_dir: str, start: str = "earliest", run_dir: str | None = None) -> DataFrame:
    """Read the landed records as a stream into a table holding each record once; returns that table."""
    run = run_dir or new_run_dir(spark, "record-stream")
    stream = record_stream.read_record_stream(spark, tb.stream_path(tables_dir, tb.TWEET_RECORDS))
    record_stream.land_records(spark, stream, f"{run}/records", f"{run}/checkpoint", skip_existing=start == "latest")
    return record_stream.read_landed(spark, f"{run}/records")


def ingest_tweet_records(spark: SparkSession, tables_dir: str, on_error: str = "quarantine", run_dir: str | None = None) -> DataFrame:
    """Stream the landed records into the tweets and quarantine tables; returns the tweets table."""
    run = run_dir or new_run_dir(spark, "ingest")
    stream = record_stream.read_record_stream(spark, tb.stream_path(tables_dir, tb.TWEET_RECORDS))
    ingest.run_ingest(spark, stream, f"{run}/tables", f"{run}/checkpoint", on_error)
    return ingest.read_tweets(spark, f"{run}/tables")


def ingest_quarantine(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the landed records through the ingest job; returns its quarantine table (rejects with reasons)."""
    run = run_dir or new_run_dir(spark, "ingest")
    stream = record_stream.read_record_stream(spark, tb.stream_path(tables_dir, tb.TWEET_RECORDS))
    ingest.run_ingest(spark, stream, f"{run}/tables", f"{run}/checkpoint")
    return ingest.read_quarantine(spark, f"{run}/tables")


def set_late_posts_apart(
    spark: SparkSession, tables_dir: str, grace_seconds: int = offsets.GRACE_SECONDS, run_dir: str | None = None
) -> DataFrame:
    """Stream the landed records into windows and a table of late posts; returns both counts for each window."""
    run = run_dir or new_run_dir(spark, "late-posts")
    lexicon = _lexicon(spark, tables_dir)
    stream = record_stream.read_record_stream(spark, tb.stream_path(tables_dir, tb.TWEET_RECORDS))
    ingest.run_ingest(
        spark,
        stream,
        f"{run}/tables",
        f"{run}/checkpoint",
        labeller=lambda posts: label_posts(posts, lexicon),
        grace_seconds=grace_seconds,
    )
    counted = ingest.read_windows(spark, f"{run}/tables").where("dimension = 'all'").select("window_start", *TALLY_COLUMNS)
    late = ingest.read_late_posts(spark, f"{run}/tables").groupBy("window_start").agg(
        F.count(F.lit(1)).alias("late"), F.max("lateness_us").alias("max_lateness_us")
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in [*TALLY_COLUMNS, "late"]]
    return counted.join(late, "window_start", "full").select("window_start", *counts, "max_lateness_us")


def frequent_hashtags(spark: SparkSession, tables_dir: str, percent: float = 1, run_dir: str | None = None) -> DataFrame:
    """Stream the labelled posts and return the hashtags that make up ``percent`` % of the tagged ones."""
    run = run_dir or new_run_dir(spark, "frequent-hashtags")
    posts = spark.readStream.schema(LABELLED_SCHEMA).parquet(tb.stream_path(tables_dir, tb.LABELLED_TWEETS))
    frequent_tags.follow_tags(spark, posts, f"{run}/tables", f"{run}/checkpoint")
    return frequent_tags.frequent_tags(frequent_tags.read_summary(spark, f"{run}/tables"), percent)


def _records_windows(spark, tables_dir, with_hashtag, run_dir, name):
    run = run_dir or new_run_dir(spark, name)
    window_job.use_rocksdb_state(spark)
    stream = record_stream.read_record_stream(spark, tb.stream_path(tables_dir, tb.TWEET_RECORDS))
    window_job.records_window_job(
        spark, stream, _lexicon(spark, tables_dir), f"{run}/windows", f"{run}/checkpoint", with_hashtag=with_hashtag
    )
    return window_job.read_window_table(spark, f"{run}/windows")


def live_sentiment_windows(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The live window job (per author and overall) over the landed records; returns the window table."""
    return _records_windows(spark, tables_dir, False, run_dir, "live-windows")


def three_dimension_windows(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The window job with the hashtag dimension added; returns the window table."""
    return _records_windows(spark, tables_dir, True, run_dir, "three-dimension-windows")


def continuous_report(spark: SparkSession, tables_dir: str, nick=None, run_dir: str | None = None) -> DataFrame:
    """Stream the stored window revisions and report after every trigger; returns all report rows."""
    run = run_dir or new_run_dir(spark, "continuous-report")
    if nick is None:
        nick = spark.range(1).select(busiest_key(_windows(spark, tables_dir), "user")).first()[0]
    report.run_continuous_report(
        spark,
        tb.stream_path(tables_dir, tb.WINDOW_UPDATES),
        f"{run}/windows",
        f"{run}/reports",
        f"{run}/checkpoint",
        nick,
        echo=False,
    )
    return report.read_reports(spark, f"{run}/reports")
