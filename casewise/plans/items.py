"""The keyed item store: built from upload lines, changed by put and delete requests, queried by get.

Every item is a row of eleven text attributes keyed by ``id``. An upload line or an
accepted put replaces its item whole. Requests are applied as whole batches with
joins and aggregates; the newest write per key is found with one partially
aggregated ``max_by``, so a key holding a large share of all writes does not
overload one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise import session
from casewise.functions.records import (ITEM_FIELDS, PUT_FIELDS, json_object, json_scalar_texts, json_string,
                                        typed_item_json)
from casewise.operators import keyed
from casewise.operators.snapshots import SnapshotTable
from casewise.sources import feeds
from casewise.sources.uploads import load_manifest, split_upload_files

LINE_ORDER = ["arrived_at", "path", "line_no"]
REQUEST_ORDER = ["sent_at", "request_id"]


def upload_store(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The store the ``.csv`` uploads build (newest line per id wins) and the rejected lines."""
    accepted, rejected = split_upload_files(files)
    return keyed.newest_per_key(accepted, "id", LINE_ORDER, ITEM_FIELDS), rejected


def put_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted PUT requests as full items with their order, and rejected ones with a reason.

    A put is accepted when its body is one JSON object whose ``id`` is a non-empty
    JSON string. Attributes take the body's strings as given and numbers as their
    JSON text; absent or null ones, and the daily fields, are NULL.
    """
    # The body is parsed in a projection of its own, and every attribute is read from that.
    puts = requests.where(F.col("method") == "PUT").select("request_id", "sent_at", json_object("body", ["id"]).alias("__body"),
                                                           json_scalar_texts("body", PUT_FIELDS).alias("__values"))
    obj = F.col("__body")
    item_id = json_string(obj["id"])
    reason = (F.when(obj.isNull(), "body is not one JSON object")
              .when(item_id.isNull(), "id is missing or not a JSON string")
              .when(item_id == "", "id is empty"))
    items = [item_id.alias("id")] + [F.col("__values")[f].alias(f) if f in PUT_FIELDS else F.lit(None).cast("string").alias(f)
                                     for f in ITEM_FIELDS[1:]]
    tagged = puts.select("request_id", "sent_at", reason.alias("reason"), *items)
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull()).select("request_id", "reason")
    return accepted, rejected


def put_items(store: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply all accepted puts after the store's own state; the last put per id (by sent_at, request_id) wins."""
    accepted, rejected = put_requests(requests)
    last = keyed.newest_per_key(accepted, "id", REQUEST_ORDER, ITEM_FIELDS)
    return keyed.upsert(store, last, "id"), rejected


def get_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("method") == "GET").select("request_id", "item_id")


def lookup_by_key(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Each GET request with the item it names; requests naming no item give no row."""
    found = keyed.lookup(get_requests(requests), store, "item_id", "id")
    return found.select("request_id", *ITEM_FIELDS)


def delete_by_key(store: DataFrame, requests: DataFrame) -> DataFrame:
    """The store without every item a DELETE request names."""
    deletes = requests.where(F.col("method") == "DELETE").select("item_id")
    return keyed.delete_keys(store, deletes, "id", "item_id")


def lookup_envelope(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Each GET answered as ``Count``, ``Items`` (typed-attribute JSON array) and ``ScannedCount``.

    The store is unique on ``id``, so a request finds at most one item; the typed
    JSON is built after the join, only for items that were asked for.
    """
    gets = get_requests(requests)
    found = store.select(*[F.col(c).alias(f"__{c}") for c in ITEM_FIELDS])
    joined = gets.join(found, F.col("item_id") == F.col("__id"), "left")
    item = F.struct(*[F.when(F.col(f"__{c}").isNotNull(), F.struct(F.col(f"__{c}").alias("S"))).alias(c)
                      for c in ITEM_FIELDS])
    matched = F.col("__id").isNotNull()
    count = F.when(matched, 1).otherwise(0).cast("int")
    items = F.when(matched, F.to_json(F.array(item))).otherwise(F.lit("[]"))
    return joined.select("request_id", count.alias("Count"), items.alias("Items"), count.alias("ScannedCount"))


def items_to_typed_json(store: DataFrame) -> DataFrame:
    return store.select("id", typed_item_json(ITEM_FIELDS).alias("item"))


EVENT_ORDER = ["ts", "src", "path", "line_no", "request_id"]
#: Answering gets in order looks through the writes of one item in spans of so many seconds.
SPAN_SECONDS = 86_400


def write_events(files: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every write as an event, and the rejected lines and puts.

    Events are ordered by ``EVENT_ORDER``: time, uploads before requests, path, line number, request
    id. A put or line carries its whole item; a delete is marked ``deleted``.
    """
    lines, bad_lines = split_upload_files(files)
    puts, bad_puts = put_requests(requests)
    deletes = requests.where((F.col("method") == "DELETE") & F.col("item_id").isNotNull())
    nothing = F.lit(None)
    line_events = lines.select(F.col("arrived_at").alias("ts"), F.lit(0).alias("src"), "path", "line_no",
                               nothing.cast("bigint").alias("request_id"), F.lit(False).alias("deleted"),
                               *ITEM_FIELDS)
    put_events = puts.select(F.col("sent_at").alias("ts"), F.lit(1).alias("src"), nothing.cast("string").alias("path"),
                             nothing.cast("int").alias("line_no"), "request_id", F.lit(False).alias("deleted"),
                             *ITEM_FIELDS)
    delete_events = deletes.select(F.col("sent_at").alias("ts"), F.lit(1).alias("src"),
                                   nothing.cast("string").alias("path"), nothing.cast("int").alias("line_no"),
                                   "request_id", F.lit(True).alias("deleted"), F.col("item_id").alias("id"),
                                   *[nothing.cast("string").alias(f) for f in ITEM_FIELDS[1:]])
    events = line_events.unionByName(put_events).unionByName(delete_events)
    rejects = reduce(DataFrame.unionByName, [
        bad_lines.select(F.lit("line").alias("kind"), "path", "line_no", F.lit(None).cast("bigint").alias("request_id"),
                         "reason"),
        bad_puts.select(F.lit("put").alias("kind"), F.lit(None).cast("string").alias("path"),
                        F.lit(None).cast("int").alias("line_no"), "request_id", "reason"),
    ])
    return events, rejects


def replay(files: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The store after applying upload lines, puts and deletes in time order.

    The last event per id decides: a put or line leaves that row, a delete leaves nothing.
    Rejected lines and puts change nothing.
    """
    events, rejects = write_events(files, requests)
    last = keyed.newest_per_key(events, "id", EVENT_ORDER, ["deleted"] + ITEM_FIELDS)
    return last.where(~F.col("deleted")).select(*ITEM_FIELDS), rejects


def answer_gets_in_order(files: DataFrame, requests: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Each GET with ``found`` and the item as the store held it at that moment; all NULL when there was none.

    Gets are put among the writes to their item, and each takes the last write before it. An item's
    history is looked through in spans of time, so that even one that most requests name is spread over
    many tasks; what a span starts with is the last write of the spans before it, of
    which only one row each is compared.
    """
    events, _ = write_events(files, requests)
    gets = requests.where(F.col("method") == "GET").select(
        F.col("sent_at").alias("ts"), F.lit(1).alias("src"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("int").alias("line_no"), "request_id", F.col("item_id").alias("key"))
    writes = events.select(*EVENT_ORDER, F.col("id").alias("key"), F.struct("deleted", *ITEM_FIELDS).alias("write"))
    history = writes.unionByName(gets, allowMissingColumns=True).withColumn("span", F.floor(F.unix_seconds("ts") / span_seconds))

    in_span = Window.partitionBy("key", "span").orderBy(*EVENT_ORDER)
    latest = F.last("write", ignorenulls=True).over(in_span.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asked = history.withColumn("latest", latest).where((F.col("src") == 1) & F.col("write").isNull())

    # A span with gets only has no write of its own: max_by leaves out rows whose order is NULL.
    order = F.when(F.col("write").isNotNull(), F.struct(*EVENT_ORDER))
    spans = history.where(F.col("key").isNotNull()).groupBy("key", "span").agg(F.max_by("write", order).alias("last_write"))
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("key", "span", F.last("last_write", ignorenulls=True).over(earlier).alias("carried"))

    item = F.coalesce("latest", "carried")
    there = F.coalesce(~item["deleted"], F.lit(False))
    return asked.join(carried, ["key", "span"], "left").select(
        "request_id", there.alias("found"), *[F.when(there, item[f]).alias(f) for f in ITEM_FIELDS])


# Queries over the stored uploads and requests.

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.table(spark, folder, "upload_files")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.table(spark, folder, "item_requests")


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return upload_store(_files(spark, folder))[0]


def publish_with_rejects(spark: SparkSession, label: str, state: DataFrame, rejects: DataFrame | None) -> DataFrame:
    """Write rejects, then publish the store state as a complete snapshot and return it."""
    root = session.run_folder(spark, label)
    if rejects is not None:
        rejects.write.mode("errorifexists").parquet(f"{root}/rejects")
    return SnapshotTable(spark, f"{root}/store").publish(state)


def put_items_query(spark: SparkSession, folder: str) -> DataFrame:
    state, rejected = put_items(_store(spark, folder), _requests(spark, folder))
    return publish_with_rejects(spark, "put_items", state, rejected)


def lookup_by_key_query(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_by_key(_store(spark, folder), _requests(spark, folder))


def delete_by_key_query(spark: SparkSession, folder: str) -> DataFrame:
    return publish_with_rejects(spark, "delete_by_key", delete_by_key(_store(spark, folder), _requests(spark, folder)),
                                None)


def lookup_envelope_query(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_envelope(_store(spark, folder), _requests(spark, folder))


def items_to_typed_json_query(spark: SparkSession, folder: str) -> DataFrame:
    return items_to_typed_json(_store(spark, folder))


def replay_item_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    state, rejects = replay(_files(spark, folder), _requests(spark, folder))
    return publish_with_rejects(spark, "replay_item_requests", state, rejects)


def answer_gets_in_order_query(spark: SparkSession, folder: str) -> DataFrame:
    return answer_gets_in_order(_files(spark, folder), _requests(spark, folder))


def upload_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the stored ``.csv`` uploads that the store refuses, with the reason."""
    _, rejected = split_upload_files(_files(spark, folder))
    return rejected.select("path", "line_no", "line", "reason")


def put_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """The stored PUT requests that are refused, with the reason."""
    return put_requests(_requests(spark, folder))[1]


def load_upload_manifest(spark: SparkSession, files: DataFrame, manifest: DataFrame, rejects_path: str) -> DataFrame:
    """Split exactly the listed files into named fields; rejected lines are written to ``rejects_path``."""
    accepted, rejected = load_manifest(files, manifest)
    rejected.write.mode("errorifexists").parquet(rejects_path)
    return accepted


def load_upload_manifest_query(spark: SparkSession, folder: str) -> DataFrame:
    """The default manifest lists every stored upload whose path ends in ``.csv``."""
    files = _files(spark, folder)
    manifest = files.where(F.col("path").endswith(".csv")).select("path")
    return load_upload_manifest(spark, files, manifest, f"{session.run_folder(spark, 'manifest')}/rejects")


# Reference statements (DuckDB, over the stored tables as views).

_FIELDS_SQL = ", ".join(f"nullif(parts[{i + 1}], '') AS {f}" for i, f in enumerate(ITEM_FIELDS))
_UPLOAD_HEADER_SQL = ",".join(ITEM_FIELDS)

UPLOAD_LINES_SQL = f"""
SELECT path, arrived_at, line_no, line, string_split(line, ',') AS parts,
       CASE WHEN line = '' OR line = '{_UPLOAD_HEADER_SQL}' THEN 'skipped'
            WHEN len(string_split(line, ',')) >= 11 AND string_split(line, ',')[1] <> '' THEN 'accepted'
            ELSE 'rejected' END AS status
FROM (SELECT path, arrived_at, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no,
             regexp_replace(unnest(lines), chr(13) || '$', '') AS line
      FROM (SELECT path, arrived_at, string_split(decode(body), chr(10)) AS lines FROM upload_files
            WHERE suffix(path, '.csv')) f) l"""

UPLOAD_STORE_SQL = f"""
SELECT {", ".join(ITEM_FIELDS)} FROM (
  SELECT {_FIELDS_SQL}, row_number() OVER (PARTITION BY parts[1] ORDER BY arrived_at DESC, path DESC,
                                                                        line_no DESC) AS rn
  FROM ({UPLOAD_LINES_SQL}) u WHERE status = 'accepted') x WHERE rn = 1"""

LOAD_UPLOAD_MANIFEST_SQL = f"""
SELECT path, line_no, {_FIELDS_SQL} FROM ({UPLOAD_LINES_SQL}) u WHERE status = 'accepted'"""

_PUT_VALUES_SQL = ", ".join(
    (f"CASE WHEN json_type(body, '$.{f}') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(body, '$.{f}') END"
     if f in PUT_FIELDS else "CAST(NULL AS VARCHAR)") + f" AS {f}" for f in ITEM_FIELDS[1:])

ACCEPTED_PUTS_SQL = f"""
SELECT request_id, sent_at, json_extract_string(body, '$.id') AS id, {_PUT_VALUES_SQL}
FROM item_requests
WHERE method = 'PUT' AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.id') = 'VARCHAR'
  AND json_extract_string(body, '$.id') <> ''"""

PUT_ITEMS_SQL = f"""
WITH store AS ({UPLOAD_STORE_SQL}),
last_put AS (SELECT {", ".join(ITEM_FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, request_id DESC) AS rn
  FROM ({ACCEPTED_PUTS_SQL}) p) x WHERE rn = 1)
SELECT * FROM store WHERE id NOT IN (SELECT id FROM last_put)
UNION ALL SELECT * FROM last_put"""

LOOKUP_BY_KEY_SQL = f"""
SELECT r.request_id, s.* FROM item_requests r JOIN ({UPLOAD_STORE_SQL}) s ON r.item_id = s.id
WHERE r.method = 'GET'"""

DELETE_BY_KEY_SQL = f"""
SELECT * FROM ({UPLOAD_STORE_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM item_requests r WHERE r.method = 'DELETE' AND r.item_id = s.id)"""

_TYPED_ITEM_SQL = ("'{' || concat_ws(',', " + ", ".join(
    f"""CASE WHEN {f} IS NOT NULL THEN '"{f}":{{"S":' || to_json({f}) || '}}' END""" for f in ITEM_FIELDS) + ") || '}'")

ITEMS_TO_TYPED_JSON_SQL = f"SELECT id, {_TYPED_ITEM_SQL} AS item FROM ({UPLOAD_STORE_SQL}) s"

LOOKUP_ENVELOPE_SQL = f"""
SELECT r.request_id, CAST(CASE WHEN s.id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS Count,
       CASE WHEN s.id IS NULL THEN '[]' ELSE '[' || s.item || ']' END AS Items,
       CAST(CASE WHEN s.id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS ScannedCount
FROM item_requests r LEFT JOIN ({ITEMS_TO_TYPED_JSON_SQL}) s ON r.item_id = s.id
WHERE r.method = 'GET'"""

WRITE_EVENTS_SQL = f"""
  SELECT arrived_at AS ts, 0 AS src, path, line_no, CAST(NULL AS BIGINT) AS request_id, false AS deleted,
         {_FIELDS_SQL}
  FROM ({UPLOAD_LINES_SQL}) u WHERE status = 'accepted'
  UNION ALL
  SELECT sent_at, 1, NULL, NULL, request_id, false, {", ".join(ITEM_FIELDS)} FROM ({ACCEPTED_PUTS_SQL}) p
  UNION ALL
  SELECT sent_at, 1, NULL, NULL, request_id, true, item_id, {", ".join("NULL" for _ in ITEM_FIELDS[1:])}
  FROM item_requests WHERE method = 'DELETE' AND item_id IS NOT NULL"""

REPLAY_ITEM_REQUESTS_SQL = f"""
WITH events AS ({WRITE_EVENTS_SQL})
SELECT {", ".join(ITEM_FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, src DESC, path DESC NULLS LAST,
                                                        line_no DESC NULLS LAST, request_id DESC NULLS LAST) AS rn
  FROM events) x WHERE rn = 1 AND NOT deleted"""

ANSWER_GETS_IN_ORDER_SQL = f"""
WITH events AS ({WRITE_EVENTS_SQL}),
before AS (
  SELECT g.request_id AS get_id, e.*, row_number() OVER (
    PARTITION BY g.request_id ORDER BY e.ts DESC, e.src DESC, e.path DESC NULLS LAST, e.line_no DESC NULLS LAST,
                                       e.request_id DESC NULLS LAST) AS rn
  FROM item_requests g JOIN events e ON e.id = g.item_id
    AND (e.ts < g.sent_at OR (e.ts = g.sent_at AND (e.src = 0 OR e.request_id < g.request_id)))
  WHERE g.method = 'GET')
SELECT g.request_id, b.get_id IS NOT NULL AS found, {", ".join(f"b.{f}" for f in ITEM_FIELDS)}
FROM item_requests g LEFT JOIN (SELECT * FROM before WHERE rn = 1 AND NOT deleted) b ON b.get_id = g.request_id
WHERE g.method = 'GET'"""

UPLOAD_REJECTS_SQL = f"""
SELECT path, line_no, line,
       CASE WHEN len(parts) < 11 THEN printf('%d fields, 11 needed', len(parts)) ELSE 'empty id' END AS reason
FROM ({UPLOAD_LINES_SQL}) u WHERE status = 'rejected'"""

PUT_REJECTS_SQL = """
SELECT request_id,
       CASE WHEN v IS NULL THEN 'body is not one JSON object'
            WHEN coalesce(json_type(v, '$.id'), '') <> 'VARCHAR' THEN 'id is missing or not a JSON string'
            ELSE 'id is empty' END AS reason
FROM (SELECT request_id, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
                              THEN body END AS v
      FROM item_requests WHERE method = 'PUT') p
WHERE v IS NULL OR coalesce(json_type(v, '$.id'), '') <> 'VARCHAR' OR json_extract_string(v, '$.id') = ''"""
