"""Wide-column store jobs over a log of cell writes (``cell_puts``).

Values are UTF-8 bytes; they are decoded with malformed sequences replaced by
U+FFFD, never failing the job. Row keys compare as exact text, which for Spark
strings is UTF-8 byte order (so ``Stu`` sorts before ``stu``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.scalars import bytes_to_text, format_record, is_valid_text, text_to_bytes, wall_clock_millis
from plover.operators.row_id import dense_row_id
from plover.operators.versions import CELL, cell_versions, merge_cells, newest_cells, retain_versions
from plover.session import save
from plover.sources.tables import read_table

STORE_VERSIONS = 3
FEED_VERSIONS = 1
HOUSEHOLD_QUALIFIERS = ["town_code", "village_code", "type", "zhipin", "tuopin_status", "members"]
BATCH_START_MS = 1769904000000  # 2026-02-01 00:00 UTC: puts from here on form the merged batch


def wide_rows(puts: DataFrame) -> DataFrame:
    """``(table_name, row_key, cells)``: family -> qualifier -> newest decoded value."""
    newest = newest_cells(puts).select("table_name", "row_key", "family", "qualifier",
                                       bytes_to_text(F.col("value")).alias("text"))
    per_row = newest.groupBy("table_name", "row_key").agg(
        F.collect_list(F.struct("family", "qualifier", "text")).alias("c"))
    families = F.array_sort(F.array_distinct(F.transform("c", lambda x: x["family"])))
    cells = F.map_from_arrays(families, F.transform(families, lambda f: F.map_from_entries(
        F.transform(F.filter("c", lambda x: x["family"] == f),
                    lambda x: F.struct(x["qualifier"], x["text"])))))
    return per_row.select("table_name", "row_key", cells.alias("cells"))


def flatten_cells(puts: DataFrame) -> DataFrame:
    """One record per current cell with its newest ts and decoded value."""
    return newest_cells(puts).select(*CELL, "ts", bytes_to_text(F.col("value")).alias("value"))


def profile_columns(puts: DataFrame, table: str = "student", family: str = "cf",
                    qualifiers: tuple[str, ...] = ("name", "age")) -> DataFrame:
    """One row per row key of ``table``; chosen cells become columns, an absent cell null."""
    newest = newest_cells(puts.where(F.col("table_name") == table))
    return newest.groupBy("row_key").agg(*[
        F.max(F.when((F.col("family") == family) & (F.col("qualifier") == q),
                     bytes_to_text(F.col("value")))).alias(q)
        for q in qualifiers])


def record_lines(profiles: DataFrame) -> DataFrame:
    return profiles.select("row_key", format_record(F.col("row_key"), F.col("name"), F.col("age")).alias("line"))


def row_get(puts: DataFrame, table: str, keys: DataFrame, family: str | None = None) -> DataFrame:
    """Newest cells of the requested rows (a semi join on the key list), optionally one family."""
    scope = puts.where(F.col("table_name") == table)
    if family is not None:
        scope = scope.where(F.col("family") == family)
    wanted = scope.join(keys.select(F.col("row_key")).distinct(), "row_key", "left_semi")
    return newest_cells(wanted).select("row_key", "qualifier", "ts",
                                       bytes_to_text(F.col("value")).alias("value"))


def row_get_versions(puts: DataFrame, table: str, keys: DataFrame, n: int) -> DataFrame:
    """Every retained version (``n`` per cell) of the requested rows' cells."""
    scope = puts.where(F.col("table_name") == table).join(
        keys.select("row_key").distinct(), "row_key", "left_semi")
    kept = retain_versions(cell_versions(scope), n)
    return kept.select("row_key", "family", "qualifier", "ts", bytes_to_text(F.col("value")).alias("value"))


def key_range(puts: DataFrame, start: str, stop: str) -> DataFrame:
    """Rows with ``start <= row_key < stop`` in byte order, with their count of distinct cells."""
    scoped = puts.where((F.col("row_key") >= start) & (F.col("row_key") < stop))
    return scoped.groupBy("table_name", "row_key").agg(
        F.countDistinct("family", "qualifier").cast("bigint").alias("cells"))


def key_substring(puts: DataFrame, needle: str) -> DataFrame:
    """Rows whose key contains ``needle`` with letters folded to lower case."""
    return (puts.where(F.lower(F.col("row_key")).contains(F.lit(needle.lower())))
            .select("table_name", "row_key").distinct())


def value_decode(puts: DataFrame) -> DataFrame:
    text = bytes_to_text(F.col("value"))
    return puts.select("put_seq", text.alias("text"), is_valid_text(F.col("value")).alias("valid"),
                       text_to_bytes(text).alias("roundtrip"))


def split_batch(puts: DataFrame, batch_start_ms: int = BATCH_START_MS) -> tuple[DataFrame, DataFrame]:
    return puts.where(F.col("ts") < batch_start_ms), puts.where(F.col("ts") >= batch_start_ms)


def store_order(cells: DataFrame) -> DataFrame:
    """Number retained cells in store order: key columns by bytes, newest version first."""
    numbered = dense_row_id(cells, [F.col(c).asc() for c in CELL] + [F.col("ts").desc()], id_col="pos")
    return numbered.select("pos", *CELL, "ts", "value")


def household_cells(households: DataFrame, versions: int = STORE_VERSIONS) -> DataFrame:
    """The household registry as versioned cells, each written at its row's update time.

    A null column writes nothing. Of writes to one cell in the same millisecond the later update
    wins, then the greater value, so the order of loading and repeated loads do not matter.
    """
    writes = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("text"))
                       for c in HOUSEHOLD_QUALIFIERS])
    puts = (households.select(F.col("house_id").cast("string").alias("row_key"), F.lit("info").alias("family"),
                              wall_clock_millis(F.col("updated_at")).alias("ts"), "updated_at", F.inline(writes))
            .where(F.col("text").isNotNull())
            .select("row_key", "family", "qualifier", "ts", "updated_at", text_to_bytes(F.col("text")).alias("value")))
    cell = ["row_key", "family", "qualifier"]
    return retain_versions(cell_versions(puts, cell, seq="updated_at"), versions, cell).select(*cell, "ts", "value")


def write_batches(puts: DataFrame, batches: int) -> list[tuple[int, int, int, int]]:
    """``(batch, first put_seq, last put_seq, puts)`` of equal shares of the log in write order."""
    numbered = dense_row_id(puts.select("put_seq"), [F.col("put_seq").asc()], id_col="place")
    total = max(numbered.count(), 1)
    batch = (F.expr(f"{batches} * place div {total}") + 1).cast("int").alias("batch")
    spans = numbered.groupBy(batch).agg(F.min("put_seq").alias("low"), F.max("put_seq").alias("high"),
                                        F.count(F.lit(1)).alias("puts"))
    return sorted(tuple(r) for r in spans.collect())


def version_changes(before: DataFrame, after: DataFrame) -> tuple[int, int, int, int]:
    """Versions held after, and how many were added, removed, or kept with other bytes."""
    key = [*CELL, "ts"]
    both = (before.select(*key, F.struct("value").alias("old"))
            .join(after.select(*key, F.struct("value").alias("new")), key, "full"))
    return tuple(both.agg(
        F.count("new"), F.count(F.when(F.col("old").isNull(), 1)), F.count(F.when(F.col("new").isNull(), 1)),
        F.count(F.when(F.col("old").isNotNull() & F.col("new").isNotNull()
                       & ~F.col("old.value").eqNullSafe(F.col("new.value")), 1))).first())


def merge_in_batches(puts: DataFrame, batches: int = 4, versions: int = STORE_VERSIONS) -> DataFrame:
    """Merge the log into an empty store batch by batch, each time into a new snapshot.

    One row per batch tells what its merge changed. The last snapshot must equal one merge of the
    whole log, or the job fails.
    """
    spark = puts.sparkSession
    store = save(retain_versions(cell_versions(puts.where(F.lit(False))), versions))
    report = []
    for batch, low, high, count in write_batches(puts, batches):
        merged = save(merge_cells(store, puts.where(F.col("put_seq").between(low, high)), versions))
        report.append((batch, count, *version_changes(store, merged)))
        store = merged
    _, *differences = version_changes(store, retain_versions(cell_versions(puts), versions))
    if any(differences):
        raise RuntimeError(f"merging in batches differs from one merge (added, removed, changed): {differences}")
    return spark.createDataFrame(report, "batch int, puts bigint, versions bigint, added bigint, removed bigint, "
                                         "changed bigint")


# Jobs.

def _puts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cell_puts")


def cell_upsert_job(spark: SparkSession, base: str, versions: int = STORE_VERSIONS, target: str | None = None) -> DataFrame:
    """Build the store before the batch, merge the batch, and store the result, at ``target`` if given."""
    before, batch = split_batch(_puts(spark, base))
    store = save(retain_versions(cell_versions(before), versions), target)
    return save(merge_cells(store, batch, versions), target).select(*CELL, "ts", "value")


def cell_version_retention_job(spark: SparkSession, base: str, n: int = FEED_VERSIONS) -> DataFrame:
    return retain_versions(cell_versions(_puts(spark, base)), n).select(*CELL, "ts", "value")


def wide_table_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return wide_rows(_puts(spark, base))


def student_profile_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return profile_columns(_puts(spark, base))


def format_record_job(spark: SparkSession, base: str) -> DataFrame:
    return record_lines(profile_columns(_puts(spark, base)))


def cell_flatten_job(spark: SparkSession, base: str) -> DataFrame:
    return flatten_cells(_puts(spark, base))


def _keys_ending(puts: DataFrame, table: str, suffix: str) -> DataFrame:
    return puts.where((F.col("table_name") == table) & F.col("row_key").endswith(suffix)).select("row_key")


def row_get_job(spark: SparkSession, base: str) -> DataFrame:
    puts = _puts(spark, base)
    keys = _keys_ending(puts, "student", "7").unionByName(
        spark.createDataFrame([("no_such_key",)], "row_key string"))
    return row_get(puts, "student", keys, family="cf")


def row_get_versions_job(spark: SparkSession, base: str) -> DataFrame:
    puts = _puts(spark, base)
    return row_get_versions(puts, "staff", _keys_ending(puts, "staff", "1"), n=2)


def key_range_scan_job(spark: SparkSession, base: str, uid: str = "stu00000") -> DataFrame:
    return key_range(_puts(spark, base), uid + "_", uid + "|")


def key_substring_filter_job(spark: SparkSession, base: str, needle: str = "STU00000_1") -> DataFrame:
    return key_substring(_puts(spark, base), needle)


def cell_order_job(spark: SparkSession, base: str) -> DataFrame:
    return store_order(cell_upsert_job(spark, base))


def household_cell_store_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the registry's cells as a new snapshot of the store, at ``target`` if given, and return it as read back."""
    return save(household_cells(read_table(spark, base, "households")), target)


def cell_store_snapshot_merge_job(spark: SparkSession, base: str) -> DataFrame:
    return merge_in_batches(_puts(spark, base))


def cell_value_decode_job(spark: SparkSession, base: str) -> DataFrame:
    return value_decode(_puts(spark, base))


# Expected-result SQL (DuckDB dialect) for the jobs whose values stay bytes or keys.

RETAINED_SQL = """
SELECT table_name, row_key, family, qualifier, ts, value
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC) AS r
      FROM (SELECT table_name, row_key, family, qualifier, ts, value
            FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier, ts
                                               ORDER BY put_seq DESC) AS w FROM cell_puts) p
            WHERE w = 1) v) x
WHERE r <= {n}
"""

CELL_UPSERT_SQL = RETAINED_SQL.format(n=3)
CELL_VERSION_RETENTION_SQL = RETAINED_SQL.format(n=1)

CELL_ORDER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY table_name, row_key, family, qualifier, ts DESC) - 1 AS BIGINT) AS pos,
       table_name, row_key, family, qualifier, ts, value
FROM ({CELL_UPSERT_SQL}) c
"""

KEY_RANGE_SCAN_SQL = """
SELECT table_name, row_key, CAST(count(DISTINCT (family, qualifier)) AS BIGINT) AS cells
FROM cell_puts WHERE row_key >= 'stu00000_' AND row_key < 'stu00000|'
GROUP BY table_name, row_key
"""

KEY_SUBSTRING_FILTER_SQL = """
SELECT DISTINCT table_name, row_key FROM cell_puts WHERE contains(lower(row_key), 'stu00000_1')
"""

HOUSEHOLD_CELL_STORE_SQL = """
SELECT row_key, family, qualifier, ts, value
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC) AS r
      FROM (SELECT *, row_number() OVER (PARTITION BY row_key, qualifier, ts ORDER BY updated_at DESC, value DESC) AS w
            FROM (SELECT CAST(house_id AS VARCHAR) AS row_key, 'info' AS family, c.q AS qualifier,
                         epoch_ms(updated_at) AS ts, encode(c.v) AS value, updated_at
                  FROM (SELECT house_id, updated_at, unnest([
                          {'q': 'town_code', 'v': town_code}, {'q': 'village_code', 'v': village_code},
                          {'q': 'type', 'v': type}, {'q': 'zhipin', 'v': zhipin},
                          {'q': 'tuopin_status', 'v': tuopin_status},
                          {'q': 'members', 'v': CAST(members AS VARCHAR)}]) AS c
                        FROM households) u
                  WHERE c.v IS NOT NULL) p) x
      WHERE w = 1) y
WHERE r <= 3
"""

CELL_STORE_SNAPSHOT_MERGE_SQL = """
WITH puts AS (
  SELECT *, CAST(4 * (row_number() OVER (ORDER BY put_seq) - 1) // count(*) OVER () + 1 AS INTEGER) AS batch
  FROM cell_puts),
sizes AS (SELECT batch, count(*) AS puts FROM puts GROUP BY batch),
stores AS (
  SELECT k, table_name, row_key, family, qualifier, ts, value
  FROM (SELECT *, row_number() OVER (PARTITION BY k, table_name, row_key, family, qualifier ORDER BY ts DESC) AS r
        FROM (SELECT s.batch AS k, p.*, row_number() OVER (
                PARTITION BY s.batch, table_name, row_key, family, qualifier, ts ORDER BY put_seq DESC) AS w
              FROM sizes s JOIN puts p ON p.batch <= s.batch) a
        WHERE w = 1) b
  WHERE r <= 3),
changes AS (
  SELECT coalesce(n.k, o.k + 1) AS batch, n.k IS NOT NULL AS is_there, o.k IS NOT NULL AS was_there,
         n.value AS new_value, o.value AS old_value
  FROM stores n FULL JOIN stores o
    ON n.k = o.k + 1 AND n.table_name = o.table_name AND n.row_key = o.row_key AND n.family = o.family
   AND n.qualifier = o.qualifier AND n.ts = o.ts)
SELECT s.batch, s.puts, count(*) FILTER (is_there) AS versions, count(*) FILTER (is_there AND NOT was_there) AS added,
       count(*) FILTER (was_there AND NOT is_there) AS removed,
       count(*) FILTER (is_there AND was_there AND new_value <> old_value) AS changed
FROM sizes s JOIN changes c ON c.batch = s.batch
GROUP BY s.batch, s.puts
"""
